"""End-to-end tests of the CLI commands, chained as an operator would run them. The input files are synthetic."""

from pathlib import Path

import pytest

from cardlens.cli import discover_queries, main
from cardlens.schema import STAGING_TABLE
from tests.tables import CSV_HEADER, make_csv_line, collect_sorted_rows, make_staging_df


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    """Return the path of a warehouse built from three transactions, two with spelling variants of one category."""
    source = tmp_path_factory.mktemp("deliveries")
    location = str(tmp_path_factory.mktemp("warehouse"))
    lines = [
        make_csv_line(),
        make_csv_line(
            trans_num="t2", merchant="Owl", category="GROCERY ", amt=30, is_fraud=1
        ),
        make_csv_line(trans_num="t3", category="fuel"),
    ]
    (source / "monday.csv").write_text("\n".join([CSV_HEADER, *lines]))
    main(["run", location, str(source), "--as-of", "2020-06-30"])
    return location


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_query_reads_warehouse_built_by_run(location, result_of):
    result_df = result_of("query", "fraud_by_category", location)
    assert collect_sorted_rows(result_df) == [
        ("GROCERY ", 2, 1, "50.00", "30.00"),
        ("fuel", 1, 0, "0.00", "0.00"),
    ]
    assert collect_sorted_rows(
        result_of("sql", location, "SELECT * FROM cards.fraud_by_category")
    ) == collect_sorted_rows(result_df)


def test_age_bands_use_as_of_date(location, result_of):
    bands_df = result_of(
        "query", "fraud_by_age_band", location, "--as-of", "2045-05-17"
    )
    assert collect_sorted_rows(bands_df, "age_band", "txns") == [("6) 65+", 3)]


def test_sql_ignores_spelling_variants_unless_table_name_is_qualified(
    location, result_of
):
    count_template = "SELECT count(DISTINCT category) AS n FROM {}dim_merchant"
    union_sql = (
        f"{count_template.format('')} UNION ALL {count_template.format('cards.')}"
    )
    assert collect_sorted_rows(result_of("sql", location, union_sql)) == [(2,), (3,)]


def test_check_prints_row_counts_for_valid_star_schema(location, capsys):
    main(["check", location])
    assert "|fact_transactions|3" in capsys.readouterr().out


def test_merge_upserts_later_delivery_from_separate_staging_table(
    spark, tmp_path, result_of
):
    location = str(tmp_path / "growing")
    namespace_args = ("--namespace", "growing")
    lines_by_command = {
        "load": [make_csv_line()],
        "merge": [
            make_csv_line(amt=12),
            make_csv_line(trans_num="t2", first_name="Bo"),
        ],
    }
    for command, lines in lines_by_command.items():
        source = tmp_path / f"{command}.csv"
        staging_args = ("--staging", f"to_{command}")
        source.write_text("\n".join([CSV_HEADER, *lines]))
        main(["import", location, str(source), *staging_args, *namespace_args])
        main([command, location, *staging_args, *namespace_args])
    statement = "SELECT first_name, amount FROM fact_transactions JOIN dim_customer USING (customer_id)"
    assert collect_sorted_rows(
        result_of("sql", location, statement, *namespace_args)
    ) == [("Ada", "12.00"), ("Bo", "10.00")]


def test_stream_output_can_be_compacted_and_queried_with_sql(
    spark, tmp_path, capsys, result_of
):
    source = str(tmp_path / "staged")
    location = str(tmp_path / "live")
    namespace_args = ("--namespace", "live")
    make_staging_df(spark, *[{}] * 12).repartition(4).write.parquet(source)
    main(
        [
            "stream",
            "hourly-kpis",
            location,
            source,
            "--files-per-batch",
            "1",
            *namespace_args,
        ]
    )
    main(["compact", location, *namespace_args])
    assert capsys.readouterr().out.split() == [
        f"file:{location}/hourly_kpis_revisions/v00000001"
    ]
    assert collect_sorted_rows(
        result_of("sql", location, "SELECT txns FROM hourly_kpis", *namespace_args)
    ) == [(12,)]


def test_lists_all_queries_and_rejects_unknown_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "absent", "anywhere"])


def test_missing_table_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table fact_transactions"):
        main(["query", "overall_kpis", str(tmp_path)])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
