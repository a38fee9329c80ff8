"""Tests for the named queries and the corpus pipeline on sample and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from crewledger.llm import corpus
from crewledger.llm.exact_search import EXACT_NEIGHBOURS_SQL, exact_neighbours
from crewledger.llm.jaccard_join import (
    SIMILAR_DOCUMENT_GROUPS_SQL,
    similar_document_groups,
)
from crewledger.llm.language_id import document_languages
from crewledger.llm.learned_index import approximate_neighbours
from crewledger.llm.lm_scoring import context_tree_scores
from crewledger.llm.mixing import source_mix
from crewledger.llm.quality import document_quality
from crewledger.llm.sentence_pieces import piece_digests
from crewledger.llm.token_files import token_file_checksums
from crewledger.llm.web_archives import ARCHIVED_PAGES_SQL, archived_pages
from crewledger.workspace import materialize
from tests.llm.samples import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

EXPECTED_COLUMNS = {
    corpus_pipeline.run: (
        "doc_id lang:string source:string n_tokens ids:array<int> round_trips:boolean"
    ),
    token_file_checksums: "doc_id start n_tokens ids_crc32",
    source_mix: "doc_id size source_size target:double taken",
    context_tree_scores: (
        "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double "
        "bits_per_byte:double"
    ),
    document_languages: "doc_id held_out:boolean lang_pred:string score:double",
    exact_neighbours: "query_id rank:int vec_id score",
    approximate_neighbours: "query_id rank:int vec_id score:double",
    document_quality: "doc_id held_out:boolean score:double predicted:int",
    similar_document_groups: "doc_id n_shingles component_id",
    archived_pages: "page_id payload_bytes payload_digest:string record_type:string refers_to",
    piece_digests: "doc_id n_tokens ids_sha256:string decoded_sha256:string",
}


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_queries_return_expected_schema(spark, small_tables, tmp_path, tables):
    for name, schema in corpus.TABLES.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    def check_query(query) -> None:
        result_df = query(spark, small_tables if tables == "sample" else str(tmp_path))
        column_specs = (
            f"{name}:{dtype}".removesuffix(":bigint")
            for name, dtype in result_df.dtypes
        )
        assert " ".join(column_specs) == EXPECTED_COLUMNS[query]
        assert "Cartesian" not in get_physical_plan(
            result_df
        ) and "NestedLoop" not in get_physical_plan(result_df)
        assert bool(collect_rows(result_df)) == (tables == "sample")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(check_query, EXPECTED_COLUMNS))


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (exact_neighbours, EXACT_NEIGHBOURS_SQL, "embeddings"),
        (similar_document_groups, SIMILAR_DOCUMENT_GROUPS_SQL, "documents"),
        (archived_pages, ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["neighbours", "groups", "archives"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).fetchall()
    assert_same_rows(query(spark, medium_tables), expected)


def test_pipeline_stages_handle_injected_documents(spark, small_tables):
    corpus_df = corpus.load(spark, small_tables, "documents")
    clean_df = corpus_df.join(
        corpus.load(spark, small_tables, "labels").filter("quality = 1"), "doc_id"
    )
    clean_ids = {doc_id for (doc_id,) in collect_rows(clean_df.select("doc_id"))}
    text = clean_df.filter("n_chars > 2000").orderBy("doc_id").first().text
    # Derive synthetic spam, unknown-language and near-duplicate documents from one clean text.
    greek_mapping = dict(
        zip(sorted(set(filter(str.islower, text))), map(chr, range(0x3B1, 0x400)))
    )
    injected_by_stage = {
        "quality": (-1, "### ".join(random.Random(0).sample(text.split(), 200))),
        "language": (-2, "".join(greek_mapping.get(letter, letter) for letter in text)),
        "near_duplicates": (9_000, f"{text} One more line."),
    }
    injected_df = documents(spark, [*injected_by_stage.values(), *edge_case_rows()])
    docs_df = with_conflicting_columns(corpus_df).unionByName(injected_df)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == injected_df.columns
        docs_df = materialize(stage(spark, docs_df, small_tables), name)
        rows_by_stage[name] = collect_rows(docs_df)

    ids_by_stage = {
        name: [row[0] for row in rows] for name, rows in rows_by_stage.items()
    }
    assert all(
        doc_id not in ids_by_stage[name]
        for name, (doc_id, _) in injected_by_stage.items()
    )
    assert clean_ids | {9_000} <= set(ids_by_stage["language"])
    word_counts = [len(tokenize(row[1])) for row in rows_by_stage["near_duplicates"]]
    assert abs(
        sum(word_counts) - sum(len(tokenize(row[1])) for row in rows_by_stage["mixing"])
    ) <= max(word_counts)
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"])
    assert_same_rows(zip(ids_by_stage["sentence_pieces"]), zip(ids_by_stage["mixing"]))
