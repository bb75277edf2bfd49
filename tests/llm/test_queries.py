"""Tests for the queries and the pipeline on the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from morrow.llm import queries, queries_sql
from morrow.llm.stages import (
    StageSpec,
    deal_into_shards,
    keep_uncontaminated,
    run_stages,
)
from morrow.sources.folders import require_current_version
from morrow.sources.tables import load_table
from tests.llm.support import (
    make_documents_df,
    has_its_columns,
    make_edge_case_rows,
    prose,
    mark_repeated_windows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_tuples

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.exact_dedup: queries_sql.EXACT_DEDUP,
    queries.url_filter: queries_sql.URL_FILTER,
    queries.minhash_near_dedup: queries_sql.MINHASH_NEAR_DEDUP,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
}


def read_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    return dict(
        to_sorted_tuples(pq.read_table(f"{data_dir}/{table}.parquet").select([0, 1]))
    )


def plain(text: str) -> str:
    return f" {' '.join(re.findall(r'\w+', text.casefold()))} "


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_feeds, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium_feeds}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_feeds), pa.table(connection.sql(REFERENCE_SQL[query]))
        )


def test_url_filter_matches_brute_force(spark, medium_feeds):
    expected = []
    for page_id, url in read_texts(medium_feeds, "pages").items():
        host, slash, path = (
            url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
        )
        host, path = host.lower(), slash + path
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(
                    matching_rules,
                    key=lambda match: len(match[0]),
                    default=(None, "allow"),
                ),
            )
        )
    assert (
        len({row[3] for row in expected}) > 2
        and to_sorted_tuples(queries.url_filter(spark, medium_feeds)) == expected
    )


def test_suffix_array_dedup_matches_brute_force(spark, small_feeds):
    texts = {doc_id: text.encode() for doc_id, text in read_texts(small_feeds).items()}
    expected = []
    for (doc_id, text), mask in zip(
        texts.items(), mark_repeated_windows(list(texts.values()), 200)
    ):
        kept_bytes = bytes(byte for byte, removed in zip(text, mask) if not removed)
        num_spans = sum(
            current > previous for previous, current in zip([False, *mask], mask)
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                num_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_sorted_tuples(queries.suffix_array_dedup(spark, small_feeds)) == expected


def test_decontamination_matches_substring_search(spark, medium_feeds):
    items = {
        item_id: plain(text)
        for item_id, text in read_texts(medium_feeds, "benchmark").items()
    }
    texts = {doc_id: plain(text) for doc_id, text in read_texts(medium_feeds).items()}
    expected = [
        (doc_id, [item_id for item_id, item in items.items() if item in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        to_sorted_tuples(
            queries.benchmark_decontamination(spark, medium_feeds), "doc_id", "item_ids"
        )
        == expected
    )


def test_sharding_reports_sizes_and_checksums_without_shuffling_text(
    spark, medium_feeds, capsys
):
    result_df = queries.sharding(spark, medium_feeds)
    texts = read_texts(medium_feeds)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert (
        to_sorted_tuples(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert to_sorted_tuples(result_df, "slot", "shard") == [
        divmod(n, 40) for n in range(len(texts))
    ]
    result_df.explain("formatted")
    assert not re.search(r"Exchange\nInput.*(row|text)#", capsys.readouterr().out)


@pytest.mark.parametrize(
    "query", [queries.sharding, queries.exact_dedup, queries.source_mixing]
)
def test_layout_and_exact_dedup_do_not_use_python_workers(
    spark, small_feeds, query, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert query(spark, small_feeds).toArrow().num_rows == len(read_texts(small_feeds))


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, medium_feeds, out, fail_commit
):
    fail_commit(3)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, medium_feeds, out.path)
    result_df = corpus_pipeline.run(spark, medium_feeds, out.path)
    assert (out / "quality_classifier").names() == ["v00000001", "v00000001.json"]

    documents_df = spark.read.parquet(f"{medium_feeds}/documents.parquet")
    tables = [
        documents_df,
        *(load_table(out / name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert all(table.dtypes == documents_df.dtypes for table in tables)
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(to_sorted_tuples(table)) for table in tables
    )
    assert raw > filtered > deduplicated > decontaminated
    assert len({row[1] for row in deduplicated}) == len(deduplicated)
    items = read_texts(medium_feeds, "benchmark").values()
    assert not any(item in row[1] for row in decontaminated for item in items)
    assert {row[0] for row in mixed} <= {row[0] for row in decontaminated} and all(
        row[4] == len(row[1]) for row in mixed
    )
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows.elements())
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20)
    assert Counter(to_sorted_tuples(result_df, *documents_df.columns)) == mixed
    assert to_sorted_tuples(result_df, "slot", "shard") == [
        divmod(n, 40) for n in range(mixed.total())
    ]
    (shard_file,) = Path(require_current_version(out / "sharding").folder.path).glob(
        "shard=7/*/*.parquet"
    )
    shard_rows = (
        pq.ParquetFile(shard_file).read().select(["slot", "doc_id", "text"]).to_pylist()
    )
    assert [tuple(row.values()) for row in shard_rows] == to_sorted_tuples(
        result_df.filter("shard = 7"), "slot", "doc_id", "text"
    )


def test_rerun_recomputes_only_stages_with_changed_input_or_settings(
    spark, tmp_path, out
):
    def write_input(table: str, id_column: str, seeds: list[int]) -> None:
        pq.write_table(
            pa.table({id_column: seeds, "text": list(map(prose, seeds))}),
            tmp_path / f"{table}.parquet",
        )

    def run_pipeline(min_doc_id: int = 0) -> tuple[list[int], list[int]]:
        filter_stage = StageSpec(settings=(min_doc_id,))(
            lambda spark, docs, data_dir: docs.filter(docs.doc_id >= min_doc_id)
        )
        stages = [
            ("first", filter_stage),
            ("clean", keep_uncontaminated),
            ("shards", deal_into_shards),
        ]
        doc_ids = [
            doc_id
            for (doc_id,) in to_sorted_tuples(
                run_stages(spark, stages, str(tmp_path), out.path), "doc_id"
            )
        ]
        return doc_ids, [
            int(require_current_version(out / name).name[1:]) for name, _ in stages
        ]

    write_input("documents", "doc_id", [1, 2, 3])
    write_input("benchmark", "item_id", [2])
    assert run_pipeline() == run_pipeline() == ([1, 3], [1, 1, 1])
    write_input("benchmark", "item_id", [3])
    assert run_pipeline() == ([1, 2], [1, 2, 2])
    write_input("documents", "doc_id", [1, 3, 4])
    assert run_pipeline() == ([1, 4], [2, 3, 3])
    assert run_pipeline(min_doc_id=2) == ([4], [3, 4, 4])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    add_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(map(has_its_columns, result))
    assert {row.doc_id for row in result} - {5} == (
        {4, 6, 7, 8, None} if rows else set()
    )
