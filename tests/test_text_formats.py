"""Tests for JSON Lines ingestion, external dump imports and CSV exports."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, udf

from gaugefold.plans.ingest.imports import import_rows
from gaugefold.plans.ingest.lines import (
    LOADED_LINES,
    REJECTED_LINES,
    load_lines,
    parse_lines,
)
from gaugefold.plans.serving.exports import export_samples, read_exported_samples
from gaugefold.schemas import LONG, READING, SAMPLE, SAMPLE_LINE, TEXT, schema
from gaugefold.sources.delimited import read_csv, write_csv
from gaugefold.sources.foreign import conform_to_schema
from gaugefold.sources.landing import land_lines
from gaugefold.sources.tables import CELLS, SAMPLES
from tests.builders import INF, NAN, at, make_dataframe, sample
from tests.compare import assert_same_rows, collect_sorted_rows

NOW = at("2025-01-02 11:00")


def line(**overrides):
    """Build a valid JSON line, then override fields with raw JSON text. None omits the field."""
    defaults = {
        "instanceId": "7",
        "parameterId": "2",
        "time": '"2025-01-02T16:30:00.000+05:30"',
        "timePeriod": '"1m"',
        "value": "41.5",
    }
    fields = {
        name: text
        for name, text in {**defaults, **overrides}.items()
        if text is not None
    }
    return "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"


VALID_LINES = {
    line(): (7, 2, NOW, "1m", 41.5),
    f" \t{line()}\r\n": (7, 2, NOW, "1m", 41.5),
    line(value=None): (7, 2, NOW, "1m", None),
    line(value="null", timePeriod='""'): (7, 2, NOW, "", None),
    line(value="-1E+3", instanceId=str(-(2**63))): (-(2**63), 2, NOW, "1m", -1000.0),
    line(value=str(10**45), parameterId=str(2**63 - 1)): (
        7,
        2**63 - 1,
        NOW,
        "1m",
        1e45,
    ),
    line(value="0.1234567890123456789"): (7, 2, NOW, "1m", 0.1234567890123456789),
    line(extra='{"value": [1, {"time": "x"}]}', Value="9"): (7, 2, NOW, "1m", 41.5),
    line(extra=f'"{"x" * 50_000}"'): (7, 2, NOW, "1m", 41.5),
    line(timePeriod='"\\u0031m "'): (7, 2, NOW, "1m ", 41.5),
    line(time='"2024-02-29T23:59:59.999Z"'): (
        7,
        2,
        at("2024-02-29 23:59:59.999"),
        "1m",
        41.5,
    ),
    line(time='"2024-12-31T23:00:00.000-00:30"'): (
        7,
        2,
        at("2024-12-31 23:30"),
        "1m",
        41.5,
    ),
}
# Synthetic malformed lines, grouped by expected rejection reason.
INVALID_LINES = {
    "not_one_json_value": [
        None,
        "",
        "disk full",
        line()[:-1],
        line() + " trailing",
        line() + line(),
        f"{line()}, 1]",
        line()[:-1] + ",}",
        line().replace('"', "'"),
        line(value="NaN"),
        line(instanceId="07"),
    ],
    "bad_instance_id": [
        "null",
        f"[{line()}]",
        *[
            line(instanceId=text)
            for text in (None, "null", '"7"', "7.0", "7e0", str(2**63))
        ],
        line(instanceId=None, instanceid="7"),
    ],
    "bad_parameter_id": [line(parameterId="[2]"), line(parameterId="true")],
    "bad_time_period": [line(timePeriod="1"), line(timePeriod="null")],
    "bad_time": [
        line(time="1735815600000"),
        line(time='"2025-02-29T10:00:00.000Z"'),
        line(time='"2025-01-02T24:00:00.000Z"'),
        line(time='"2025-01-02T10:00:00Z"'),
        line(time='"2025-01-02T10:00:00.000"'),
        line(time='"2025-01-02 10:00:00.000Z"'),
        line(time='"2025-01-02T10:00:00.000+0530"'),
        line(time='"2025-01-02T10:00:00.000Z\\n"'),
    ],
    "bad_value": [line(value='"41.5"'), line(value="false"), line(value="{}")],
}


def make_lines_df(spark, lines):
    return make_dataframe(
        spark, SAMPLE_LINE, [(n, NOW, text) for n, text in enumerate(lines)]
    )


def test_valid_lines_are_parsed_by_field_name(spark_abroad):
    parsed_df = parse_lines(make_lines_df(spark_abroad, VALID_LINES)).select(
        "line_id", "reason", *READING.names
    )
    assert_same_rows(
        parsed_df,
        [(n, None, *reading) for n, reading in enumerate(VALID_LINES.values())],
    )


def test_invalid_lines_are_quarantined_once_with_their_text_and_reason(
    spark, new_store
):
    rejected_lines = [
        (text, reason) for reason, lines in INVALID_LINES.items() for text in lines
    ]
    store = new_store()
    landing_dir = land_lines(make_lines_df(spark, [text for text, _ in rejected_lines]))
    for _ in range(2):
        load_lines(store, landing_dir)
    assert_same_rows(
        store.read(REJECTED_LINES).select("line", "reason"), rejected_lines
    )
    assert store.read(LOADED_LINES).isEmpty()


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#",
    ]
    texts += ["null", "\\N", "NaN", "\t", "\ufeffé監視🙂", "a\0b", "x" * 70_000]
    csv_schema = schema(text=TEXT, id=LONG, again=TEXT)
    rows = [(text, n, text) for n, text in enumerate(texts)]
    write_csv(
        make_dataframe(spark, csv_schema, rows),
        tmp_path / "out",
        "part",
        lit("all"),
        ["id"],
    )
    assert_same_rows(
        read_csv(spark, tmp_path / "out", csv_schema, "part").drop("part"), rows
    )


def test_export_round_trips_exactly_and_partitions_by_period(spark_abroad, tmp_path):
    periods = ["1m", "1M", "1m ", "", "a/b=c"]
    values = [None, NAN, INF, -INF, 0.1 + 0.2, 1e-300]
    samples = [
        sample(
            f"2024-03-10 02:30:0{n}.000001", value, period=period, written="1900-01-01"
        )
        for period in periods
        for n, value in enumerate(values)
    ]
    path = tmp_path / "export"
    export_samples(make_dataframe(spark_abroad, SAMPLE, samples), path)
    assert repr(collect_sorted_rows(read_exported_samples(spark_abroad, path))) == repr(
        collect_sorted_rows(samples)
    )
    assert len(
        {partition_dir.name.lower() for partition_dir in path.glob("period=*")}
    ) == len(periods)

    monthly_df = read_exported_samples(spark_abroad, path, "1M")
    assert_same_rows(monthly_df, [row for row in samples if row[3] == "1M"])
    for file in Path(path).glob("period=*/*.csv"):
        times = [row.split(",")[2] for row in file.read_text().splitlines()[1:]]
        assert times == sorted(times, reverse=True)


def test_export_reads_each_sample_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    samples = [sample(NOW, 1.0, instance) for instance in range(50)]
    export_samples(
        make_dataframe(spark, SAMPLE, samples).filter(count_rows_udf()),
        tmp_path / "export",
    )
    assert rows_read.value == len(samples)


def test_export_splits_skewed_series_and_limits_files_for_rare_period(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_samples = [sample(NOW + timedelta(hours=n), 1.0) for n in range(1000)]
    rare_period_samples = [
        sample(NOW, 1.0, instance, period="5m") for instance in range(100)
    ]
    path = tmp_path / "export"
    export_samples(
        make_dataframe(session, SAMPLE, skewed_samples + rare_period_samples).coalesce(
            1
        ),
        path,
    )
    assert 0 < len(list(path.glob("period=5m_*/*.csv"))) <= 8
    rows_by_file = [
        file.read_text().splitlines()[1:] for file in path.glob("period=1m_*/*.csv")
    ]
    assert (
        sum(map(len, rows_by_file))
        == len(skewed_samples)
        > 2 * max(map(len, rows_by_file))
    )
    assert all(rows == sorted(rows, reverse=True) for rows in rows_by_file)


@pytest.mark.parametrize("copies", [0, 2])
def test_export_preserves_null_keys_and_duplicate_rows(spark, tmp_path, copies):
    # Synthetic rows, each with a different field set to null.
    base_row = sample(NOW, 1.0)
    samples = [
        (*base_row[:n], None, *base_row[n + 1 :]) for n in range(len(base_row))
    ] * copies
    export_samples(make_dataframe(spark, SAMPLE, samples), tmp_path / "export")
    assert_same_rows(read_exported_samples(spark, tmp_path / "export"), samples)


def test_import_resolves_columns_by_name_and_converts_to_utc(spark_abroad, new_store):
    dump_df = spark_abroad.sql("""
        SELECT '1m' AS timePeriod, 40 AS VALUE, 2 AS parameterId, instanceId, 'x' AS other,
               TIMESTAMP '2015-04-12 17:56:00+04:00' AS time
        FROM VALUES (1), (1), (NULL) AS dump(instanceId)
        """)
    store = new_store()
    with pytest.raises(Exception, match="has no instance_id"):
        import_rows(store, SAMPLES, dump_df)
    assert not store.table(SAMPLES).exists()
    import_rows(store, SAMPLES, dump_df.dropna())
    assert_same_rows(
        store.read(SAMPLES), [(1, 2, at("2015-04-12 13:56"), "1m", 40.0, None, None)]
    )
    with pytest.raises(ValueError, match="project_id"):
        conform_to_schema(dump_df, CELLS)
