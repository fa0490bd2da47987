"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tillcast.llm import sanitisation
from tillcast.llm.sanitisation import DisclosurePolicy, sanitise
from tillcast.operators.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_CELLS
from tillcast.runtime import create_small_dataframe

CARD_NUMBER = "4111 1111 1111 1111"
EMAIL_ADDRESS = "zq@example.org"


def random_text(seed):
    fragments = [
        *"a.@-+ ()10é😀\n",
        "255",
        "256",
        ".7",
        "x@y.z",
        "1.2.3.4",
        CARD_NUMBER,
        "+1 (555) 010-0199",
        "000000",
    ]
    return "".join(random.Random(seed).choices(fragments, k=14))


def test_entity_spans_match_brute_force_on_edge_cases_and_random_texts(spark):
    texts = [
        None,
        "",
        "a@b.c+d@e.f",
        "0000000000000000000001.2.3.04",
        "300.1.1.1.1",
        "+000000000000",
        "1 " * 30_000,
    ]
    texts += [
        " ".join(f"u{n}@example.org" for n in range(size)) for size in (127, 128, 700)
    ]
    texts += map(random_text, range(300))
    long_word = "x" * 300_000 + f" {EMAIL_ADDRESS}"
    rows = [*enumerate(texts), (2, texts[2]), (None, long_word)]

    result_df = sanitise(
        create_documents_df(spark, rows), DisclosurePolicy(min_contexts=10_000)
    )
    actual = result_df.collect()

    assert result_df.columns == [
        *create_documents_df(spark, []).columns,
        "pii_spans",
    ] and len(actual) == len(rows)
    for row in actual:
        expected = (
            [("email", 300_001, 300_015)]
            if row.doc_id is None
            else brute_force.entity_spans(texts[row.doc_id])
        )
        assert list(map(tuple, row.pii_spans)) == expected and row.key == "extra"
        assert expected or row.text == texts[row.doc_id]
    redacted = {row.doc_id: row.text for row in actual}
    assert (redacted[2], redacted[5], redacted[9]) == (
        "[EMAIL][EMAIL]",
        "[PHONE]",
        " ".join(["[EMAIL]"] * 700),
    )


@pytest.mark.parametrize("everywhere", [False, True])
def test_disclosing_terms_are_removed_or_generalised(spark, everywhere, capsys):
    # Quorvax always co-occurs with the email address, Elmsby usually does, and the other terms are common.
    # Yarrow appears only in duplicates of one text.
    rows = [
        (n, f"note{n} ask Quorvax of Elmsby at {EMAIL_ADDRESS} today") for n in range(4)
    ]
    rows += [
        (4, "we visited Elmsby"),
        *((5 + n, f"ask Yarrow about {CARD_NUMBER}") for n in range(5)),
    ]
    rows += [(10 + n, f"ask of at today {generate_text(n, 8)}") for n in range(60)]

    result_df = sanitise(
        create_documents_df(spark, rows), DisclosurePolicy(everywhere=everywhere)
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}

    assert rows_by_id[0].text == "note0 ask  of [NAME] at [EMAIL] today"
    assert list(map(tuple, rows_by_id[0].pii_spans)) == [
        ("term", 10, 17),
        ("term", 21, 27),
        ("email", 31, 45),
    ]
    assert rows_by_id[4].text == (
        "we visited [NAME]" if everywhere else "we visited Elmsby"
    )
    assert rows_by_id[5].text == "ask Yarrow about [CARD]"
    assert all(
        rows_by_id[doc_id].text == text and not rows_by_id[doc_id].pii_spans
        for doc_id, text in rows[10:]
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("cells", [DEFAULT_BROADCAST_CELLS, 0])
def test_default_policy_redacts_disclosing_terms_in_documents_without_entities(
    spark, configure, plan_of, cells
):
    configure(BROADCAST_SETTING, cells)
    rows = [(n, f"note{n} Elmsby {EMAIL_ADDRESS}") for n in range(4)] + [
        (4, "we visited Elmsby")
    ] * 2
    clean = {10 + n: generate_text(n, 8) for n in range(60)} | {8: None, 9: ""}

    result_df = sanitise(create_documents_df(spark, [*rows, *clean.items()]))
    actual = result_df.collect()

    term_only_rows = [
        (row.text, list(map(tuple, row.pii_spans))) for row in actual if row.doc_id == 4
    ]
    assert term_only_rows == [("we visited [NAME]", [("term", 11, 17)])] * 2
    assert {row.doc_id: row.text for row in actual if not row.pii_spans} == clean
    assert (
        not cells
        or "Exchange hashpartitioning(key"
        not in plan_of(result_df).split("BroadcastExchange")[0]
    )


def test_redacts_name_far_from_cooccurring_email_address(spark):
    bodies = [
        f"{generate_text(n, 300)} {generate_text('signature', 40)}" for n in range(3)
    ]
    rows = [(n, f"Quorvax {body} {EMAIL_ADDRESS}") for n, body in enumerate(bodies)]
    rows += [(10 + n, bodies[n % 3]) for n in range(90)]

    actual = {
        row.doc_id: row.text
        for row in sanitise(create_documents_df(spark, rows)).collect()
    }

    assert actual == dict(rows) | {
        n: f" {body} [EMAIL]" for n, body in enumerate(bodies)
    }


def test_two_cooccurrences_trigger_redaction_only_when_significant(spark):
    rows = [
        (0, f"ask Yarrow about {CARD_NUMBER}"),
        (1, f"{CARD_NUMBER} belongs to Yarrow"),
    ]

    def sanitise_with_background_docs(num_docs):
        result_df = sanitise(
            create_documents_df(
                spark, rows + [(10 + n, generate_text(n, 8)) for n in range(num_docs)]
            )
        )
        return [
            row.text
            for row in result_df.where("doc_id < 2").orderBy("doc_id").collect()
        ]

    assert sanitise_with_background_docs(200) == [
        "ask  about [CARD]",
        "[CARD] belongs to ",
    ]
    assert sanitise_with_background_docs(2) == [
        "ask Yarrow about [CARD]",
        "[CARD] belongs to Yarrow",
    ]


def test_rare_words_in_near_duplicates_are_not_redacted(spark):
    rows = [
        (n, f"{generate_text('copy', 200)} edit{n} {EMAIL_ADDRESS}") for n in range(5)
    ]
    rows += [
        (9, generate_text("copy", 20)),
        *((10 + n, generate_text(n, 8)) for n in range(200)),
    ]

    actual = {
        row.doc_id: row.text
        for row in sanitise(create_documents_df(spark, rows)).collect()
    }

    assert actual == {
        doc_id: text.replace(EMAIL_ADDRESS, "[EMAIL]") for doc_id, text in rows
    }


def test_redacts_name_in_form_letters_and_preserves_template(spark):
    def make_letter(doc_id, name, address):
        return f"Dear {name}, {generate_text('form', 60)} {address} Ref {doc_id}"

    rows = [(n, make_letter(n, "Quorvax", EMAIL_ADDRESS)) for n in range(40)] + [
        (999, "we met Quorvax")
    ]
    rows += [(n, make_letter(n, "customer", "")) for n in range(40, 440)]

    actual = {
        row.doc_id: row.text
        for row in sanitise(create_documents_df(spark, rows)).collect()
    }

    assert actual == {
        doc_id: text.replace(EMAIL_ADDRESS, "[EMAIL]").replace("Quorvax", "")
        for doc_id, text in rows
    }


def test_disclosure_scores_match_brute_force_and_skewed_document_is_split_across_tasks(
    spark, monkeypatch
):
    rng = random.Random(4)
    texts = []
    cooccurrence_dfs = []
    for _ in range(500):
        person = rng.randrange(25)
        parts = f"name{person} " * (rng.random() < 0.9), f"u{person}@example.org " * (
            rng.random() < 0.4 + person / 40
        )
        texts += ["".join(parts) + generate_text(rng.random(), 6)] * rng.choice(
            [1, 1, 3]
        )
    texts.append(
        " ".join(f"name{person} u{person}@example.org" for person in range(25))
    )
    corpus_df = create_documents_df(spark, enumerate(texts)).select("text")
    pii_df = corpus_df.withColumn(
        "entities", sanitisation.find_entity_spans(col("text"))
    ).where("size(entities) > 0")
    find_cooccurrences = sanitisation._meetings
    monkeypatch.setattr(sanitisation, "_MEETINGS_PER_TASK", 100)
    monkeypatch.setattr(
        sanitisation,
        "_meetings",
        lambda *args: cooccurrence_dfs.append(df := find_cooccurrences(*args)) or df,
    )

    actual = dict(
        sanitisation.disclosing_terms(
            corpus_df, pii_df, DisclosurePolicy(copied_share=2)
        ).collect()
    )

    expected_df = create_small_dataframe(
        spark,
        brute_force.compute_disclosure_scores(texts, 0.8).items(),
        "term string, share double",
    )
    assert actual == pytest.approx(
        dict(expected_df.select(xxhash64("term"), "share").collect())
    )
    assert len(actual) > 30 and min(actual.values()) < 0.95
    skewed_rows = (
        cooccurrence_dfs[0]
        .select("length", spark_partition_id().alias("task"))
        .toPandas()
        .query("length > 40")
    )
    assert (
        len(skewed_rows) > 500
        and skewed_rows.task.value_counts(normalize=True).max() < 0.5
    )


def test_preserves_text_between_ip_addresses_in_long_log(spark):
    def build_log(address_fn):
        return (
            "".join(
                f"\N{BYTE ORDER MARK}é😀 line {n} from {address_fn(n)}"
                for n in range(30_000)
            )
            + "\x00."
        )

    text = build_log(lambda n: f"10.0.{n // 256}.{n % 256}")
    (row,) = sanitise(create_documents_df(spark, [(1, text)])).collect()
    assert (
        row.text.split("[IP]") == build_log(lambda n: "[IP]").split("[IP]")
        and len(row.pii_spans) == 30_000
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
