"""Tests for the corpus jobs and pipeline on the sample tables."""

import html
import re
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tillcast.catalog import get_equivalent_sql
from tillcast.llm import jobs
from tillcast.llm.byte_pairs import load_ranks
from tillcast.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "job",
    [
        jobs.web_archive_round_trip,
        jobs.benchmark_contamination,
        jobs.nearest_vectors,
        jobs.filter_interactions,
    ],
)
def test_jobs_match_equivalent_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir).toArrow(), run_sql(get_equivalent_sql(job), sample_dir)
    )


def test_language_identification_is_accurate_on_held_out_documents(
    spark, sample_dir, corpus
):
    predictions = (
        jobs.language_identification(spark, sample_dir)
        .toPandas()
        .join(corpus, on="doc_id")
    )
    assert len(predictions) == len(corpus) and 0.15 < predictions.held_out.mean() < 0.35
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.95


def test_held_out_toxic_documents_score_above_clean_ones(spark, data_root):
    folder = data_root / "sf0.01"
    predictions = (
        jobs.toxicity_scores(spark, str(folder))
        .toPandas()
        .merge(pd.read_parquet(folder / "labels.parquet"))
    )
    clean_scores, toxic_scores = (
        group.score.to_numpy()
        for _, group in predictions[predictions.held_out].groupby("toxic")
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (predictions.predicted == predictions.toxic)[
        predictions.held_out
    ].mean() > 0.92


def test_main_text_extraction_returns_article_content(spark, sample_dir):
    expected = []
    for page in pd.read_parquet(f"{sample_dir}/pages.parquet").itertuples():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert rows_of(jobs.main_texts(spark, sample_dir)) == sorted(expected)


def test_pii_detection_matches_brute_force(spark, sample_dir, corpus):
    expected = []
    for doc_id, spans in corpus.text.map(brute_force.entity_spans).items():
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256(
                    ",".join(":".join(map(str, span)) for span in spans)
                ),
            )
        )
    assert [
        row[:6] for row in rows_of(jobs.personal_data(spark, sample_dir))
    ] == expected


def test_near_duplicate_clusters_match_brute_force(spark, sample_dir, corpus):
    actual = (
        jobs.near_duplicate_classes(spark, sample_dir)
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == brute_force.cluster_duplicates(corpus.text.to_dict(), 3, 85)


def test_token_digests_match_reference_tokenizers(spark, sample_dir, corpus):
    expected_index = brute_force.build_token_index(
        jobs.resolve_vocabulary_path(jobs.STORE_TOKENIZER), corpus.text.to_dict()
    )
    assert rows_of(jobs.token_store_round_trip(spark, sample_dir)) == expected_index

    encoding = brute_force.tiktoken_encoding(
        load_ranks(jobs.resolve_vocabulary_path(jobs.MULTILINGUAL_RANKS))
    )
    assert rows_of(jobs.byte_pair_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            brute_force.sha256(brute_force.pack_uint32_le(ids)),
            brute_force.sha256(corpus.text[doc_id]),
        )
        for doc_id, ids in corpus.text.map(encoding.encode_ordinary).items()
    ]


def test_spelling_variants_match_brute_force(spark, sample_dir, corpus):
    words = (word for text in corpus.text for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    expected = brute_force.group_spelling_variants(
        Counter(re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words)
    )
    assert rows_of(jobs.spelling_variants(spark, sample_dir)) == expected and any(
        row[1] for row in expected
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, corpus):
    expected = []
    for doc_id, (kept_bytes, spans) in zip(
        corpus.index,
        brute_force.remove_repeated_spans(corpus.text.tolist(), 200),
        strict=True,
    ):
        size = len(corpus.text[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                brute_force.sha256(kept_bytes),
            )
        )
    assert rows_of(jobs.repeated_passages(spark, sample_dir)) == expected and any(
        row[3] > 1 for row in expected
    )


def write_corpus(spark, folder, rows, labels, benchmark_items):
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").coalesce(
        1
    ).write.parquet(f"{folder}/labels.parquet")
    create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_removes_injected_issues_and_keeps_clean_documents(spark, tmp_path):
    # The toxic word, benchmark item and email address are synthetic.
    clean = {n: generate_text(n, 80) for n in range(120)} | {
        120: None,
        121: "",
        122: generate_text("long", 30_000),
    }
    toxic = {
        200 + n: f"{generate_text(200 + n, n)} grobnak {generate_text(300 + n, 40)}"
        for n in range(40)
    }
    injected = {
        300: clean[1],
        301: clean[2] + " more",
        302: f"{generate_text(302, 50)} {generate_text('item', 15)}",
    }
    injected[303] = "write to someone@example.org soon"
    labels = [(n, 0) for n in range(100)] + [(200 + n, 1) for n in range(30)]
    rows = [*(clean | toxic | injected).items(), (3, clean[3]), (None, "without an id")]
    folder = write_corpus(
        spark, tmp_path, rows, labels, [(1, generate_text("item", 15))]
    )

    actual = corpus_pipeline.run(spark, folder).collect()

    expected = clean | {120: "", 303: "write to [EMAIL] soon", None: "without an id"}
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(row.n_tokens == len(row.token_ids) for row in actual)


def test_stages_handle_empty_corpus_and_preserve_schema(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result_df.collect() == [] for result_df in results)
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])


def test_pipeline_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    first_dir, other_dir = (
        write_corpus(spark, tmp_path / text, [(1, text)], [], [])
        for text in ("first", "other")
    )
    checkpoint_dir, calls = tmp_path / "work", []

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.selectExpr("doc_id", f"concat(text, ' {name}') AS text")

        return name, stage

    def run_pipeline(folder):
        calls.clear()
        return [
            row.text
            for row in corpus_pipeline.run_with_checkpoints(
                spark, folder, str(checkpoint_dir)
            ).collect()
        ], "".join(calls)

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    assert run_pipeline(first_dir) == (["first a b c"], "abc")
    assert run_pipeline(first_dir) == (["first a b c"], "")
    next(checkpoint_dir.glob("b-*/*/_SUCCESS")).unlink()
    assert run_pipeline(first_dir) == (["first a b c"], "bc")
    assert run_pipeline(other_dir) == (["other a b c"], "abc")
