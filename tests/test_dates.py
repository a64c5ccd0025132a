import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from hirelake.functions.dates import DateStyle, date_key, with_valid_date, parse_date
from hirelake.operators.cleaning import clean_dates
from tests.support import assert_rows_equal, create_df, get_physical_plan, settings

SAMPLE_DATE = date(2023, 8, 5)

STRICT = ["2023-08-05", "08/05/2023", "05-Aug-2023", "05-AUG-2023", "05-aug-2023"]
UNPADDED = ["2023-8-5", "2023-08-5", "8/5/2023", "5-Aug-2023"]
LENIENT = [
    " 2023-08-05",
    "2023-08-05 ",
    "  8/5/2023 ",
    " 5-Aug-2023",
    "05-August-2023",
    "05-AUGUST-2023T10:00",
    "2023-08-05T23:10:00-07:00",
    "2023-08-05 10:20:30.123",
    "08/05/2023 10:20:30 Europe/Oslo",
]
UNPARSEABLE_DATES = [
    None,
    "",
    " ",
    "n/a",
    "2023",
    "2023-08",
    "2023-08-",
    "2023-02-29",
    "02/30/2023",
    "31-Feb-2023",
    "13/05/2023",
    "00/05/2023",
    "08/05/23",
    "08/05/23 10:00",
    "08/05/20233",
    "12023-08-05",
    "+023-08-05",
    "0000-08-05",
    "2023-08-055",
    "2023-08-05x",
    "2023/08/05",
    "05-Sept-2023",
    "05-08-2023",
    "٢٠٢٣-٠٨-٠٥",
    "today",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_each_style_parses_its_formats_regardless_of_session_config(
    spark, ansi, policy
):
    expected = [
        *((text, SAMPLE_DATE, SAMPLE_DATE, SAMPLE_DATE) for text in STRICT),
        *((text, None, SAMPLE_DATE, SAMPLE_DATE) for text in UNPADDED),
        *((text, None, None, SAMPLE_DATE) for text in LENIENT),
        *((text, None, None, None) for text in UNPARSEABLE_DATES),
    ]
    df = create_df(spark, "text string", *(row[:1] for row in expected)).repartition(1)
    conf_overrides = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.legacy.timeParserPolicy": policy,
    }
    with settings(spark, conf_overrides):
        parsed_columns = [
            parse_date(col("text"), style).alias(style.value) for style in DateStyle
        ]
        assert_rows_equal(df.select("text", *parsed_columns), expected)


def test_all_leap_year_dates_round_trip(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    formats = [
        "%Y-%m-%d",
        "%Y-%-m-%-d",
        "%m/%d/%Y",
        "%-m/%-d/%Y",
        "%d-%b-%Y",
        "%-d-%B-%Y",
    ]
    rows = [(day.strftime(fmt), day) for day in days for fmt in formats]
    cleaned_df = clean_dates(create_df(spark, "text string, day date", *rows), "text")
    assert_rows_equal(cleaned_df, [(day, day) for _, day in rows])


def reference_parse_date(text):
    date_match = re.match(r" *(\w+([-/])\w+\2\d+)([T ]|$)", text)
    for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y", "%d-%B-%Y") if date_match else ():
        with suppress(ValueError):
            return datetime.strptime(date_match[1], fmt).date()
    return None


def test_fuzzed_dates_match_python_reference_parser(spark):
    rng = Random(7)
    date_strings = STRICT + UNPADDED + LENIENT
    for _ in range(20_000):
        text = rng.choice(date_strings[: rng.choice([18, 200])])
        position = rng.randrange(11)
        char = rng.choice([*"0123-/ T+x", ""])
        date_strings.append(
            text[:position] + char + text[position + rng.randrange(2) :]
        )
    df = create_df(spark, "text string", *zip(date_strings)).repartition(1)
    parsed_df = df.withColumn("day", parse_date(col("text")))
    assert_rows_equal(
        parsed_df, [(text, reference_parse_date(text)) for text in date_strings]
    )


def test_clean_dates_preserves_column_order_and_is_idempotent(spark):
    timestamp = datetime(2023, 8, 5, 9)
    df = create_df(
        spark, "a string, b int, c timestamp_ntz", ("8/5/2023", 1, timestamp)
    )
    cleaned_twice_df = clean_dates(clean_dates(df, "a", "c"), "a", "c")
    assert cleaned_twice_df.columns == df.columns
    assert_rows_equal(cleaned_twice_df, [(SAMPLE_DATE, 1, SAMPLE_DATE)])


def test_date_filter_does_not_reparse_column(odd):
    baseline_plan = get_physical_plan(clean_dates(odd.applications, "apply_date"))
    filtered_plan = get_physical_plan(
        with_valid_date(odd.applications, "apply_date").filter(
            col("apply_date") > SAMPLE_DATE
        )
    )
    assert filtered_plan.count("RLIKE") == baseline_plan.count("RLIKE")


def test_date_key(spark):
    keys_df = create_df(spark, "day date", (SAMPLE_DATE,), (None,)).select(
        date_key(col("day"))
    )
    assert_rows_equal(keys_df, [(20230805,), (None,)])
