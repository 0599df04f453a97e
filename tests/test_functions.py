"""Test column functions for text, timestamps, document paths and severity bands."""

import sys
from datetime import date, timedelta

from pyspark.sql.functions import col

from caretrail.functions import bands, casts, paths, text, times
from caretrail.sources.tables import create_literal_df
from tests.support import at, collect_by_key


def apply(spark, column_fn, values, data_type: str = "string") -> dict:
    values = list(values)
    df = create_literal_df(
        spark, enumerate(values), f"position long, value {data_type}"
    )
    results = collect_by_key(
        df.select("position", column_fn(col("value")).alias("result")),
        "position",
        "result",
    )
    return dict(zip(values, results.values(), strict=True))


def test_strip_and_is_filled_handle_unicode_whitespace_consistently(spark):
    # Python treats the four separator control characters as whitespace; Unicode does not.
    whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(text.WHITE_SPACE) == whitespace
    assert set(
        apply(spark, text.strip, (f"{char}a b{char}" for char in whitespace)).values()
    ) == {"a b"}
    assert set(apply(spark, text.is_filled, [*whitespace, "", None]).values()) == {
        False
    }
    assert set(
        apply(spark, text.is_filled, ["\x1c", "\N{ZERO WIDTH SPACE}", " a"]).values()
    ) == {True}


def test_title_case_matches_python(spark):
    cities = ["embu-guaçu", " SÃO PAULO\t", "n/a", "d'água", "vila 2irmãos", ""]
    assert apply(spark, text.title_label, cities) == {
        city: city.strip().title() for city in cities
    }


def test_masks_emails_and_ids(spark):
    # The email addresses are synthetic.
    cases = {
        " Someone@example.org\n": "Som***@example.org",
        "a@b@c": "a***@b@c",
        "@x": "***@x",
        "no sign": None,
    }
    assert apply(spark, text.mask_email, cases) == cases
    assert apply(spark, text.mask_id, ["abcdefgh", "çé"]) == {
        "abcdefgh": "abcdef…",
        "çé": "çé…",
    }


def test_to_whole_number_returns_integer_or_null(spark):
    cases = {
        "3.0": 3,
        " 4": 4,
        "1e1": 10,
        str(2**63 - 1): 2**63 - 1,
        "2.5": None,
        "1e19": None,
        "": None,
    }
    assert apply(spark, casts.to_whole_number, cases) == cases


def test_sunday_week_matches_strftime(spark):
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(3000)]
    assert apply(spark, times.sunday_week, days, "date") == {
        day: int(f"{day:%U}") for day in days
    }


def test_utc_date_ignores_session_timezone(spark):
    timestamps = [
        at("2026-01-28T00:00:00"),
        at("2026-01-27T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert apply(spark, times.utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }


def test_age_increments_on_birthday(spark):
    cases = {
        date(2008, 2, 28): 18,
        date(2008, 2, 29): 17,
        date(2026, 3, 1): -1,
        None: None,
    }
    assert (
        apply(
            spark,
            lambda birth_date: times.age_in_years(birth_date, date(2026, 2, 28)),
            cases,
            "date",
        )
        == cases
    )


def test_from_date_text_accepts_only_iso_timestamps_and_dd_mm_yyyy(spark):
    cases = {
        " 2026-03-01T10:00:00.250Z\n": at("2026-03-01T10:00:00.25"),
        "01/03/2026": at("2026-03-01"),
    }
    cases |= dict.fromkeys(
        [
            "31/02/2026",
            "1/3/2026",
            "2026-03-01",
            "2026-03-01T10:00:60.000Z",
            "01/01/0000",
            "",
            None,
        ]
    )
    assert apply(spark, times.from_date_text, cases) == cases


def test_severity_bands_are_contiguous_and_label_null_and_nan_as_unavailable(spark):
    scores = [-1.0, 4.0, 4.5, 9.0, 14.5, 19.0, 19.1, None, float("nan")]
    assert list(
        apply(spark, bands.SEVERITY["PHQ"].label, scores, "double").values()
    ) == [
        *["Sem depressão"] * 2,
        *["Leve"] * 2,
        *["Moderadamente grave"] * 2,
        "Grave",
        *["N/D"] * 2,
    ]


def test_score_context_is_derived_from_document_path(spark):
    cases = {
        "": "Vínculo não observável",
        "documents/users/a": "Triagem/Baseline",
        "documents/users/a/journeys/GAD": "Jornada",
        "documents/users/a/journeys/GAD/sessions": "Jornada",
        "documents/users/a/journeys/mysessions/x": "Jornada",
        "documents/users/a/journeys/GAD/sessions/s3/sessions/s4": "Sessão s3",
    }
    assert apply(spark, paths.score_context, cases) == cases
