"""Stages of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from equiscore.llm.near_duplicates import near_duplicates
from equiscore.llm.routing import set_apart


def test_rows_set_apart_hold_every_row_of_the_keys(odd):
    wanted = odd.where("doc_id % 7 = 0 or doc_id is null").select("doc_id")
    others, likely = set_apart(odd, wanted, "doc_id")
    assert others.columns == odd.columns
    assert others.count() + likely.count() == odd.count()
    assert others.where("doc_id % 7 = 0 or doc_id is null").count() == 0
    assert likely.count() < odd.count() / 2


def test_one_document_of_each_group_stays(spark, odd):
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, odd, "").collect()]
    first = {r.doc_id for r in near_duplicates(odd).where("doc_id <=> component_id").collect()}
    assert len(kept) == len(set(kept))
    assert set(kept) == first


def test_documents_with_null_or_repeated_ids_stay_unless_their_text_is_a_copy(spark):
    texts = [" ".join(f"t{i}w{k}" for k in range(40)) for i in range(9)]
    # Ids 1 and 2 have two texts each; one text without an id is a near copy of document 3.
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (3, texts[4]), (None, texts[4] + " more"),
            *[(None, t) for t in texts[5:]]]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_to_weights(spark, kept.union(kept.where("doc_id is null")), "").collect()
    assert {r.text for r in mixed} == set(texts) and len(mixed) < 2 * (len(texts) + 4)


def test_an_empty_table_stays_empty(spark, nothing):
    assert corpus_pipeline.keep_one_of_each_group(spark, nothing, "").columns == corpus_pipeline.COLUMNS
    assert corpus_pipeline.keep_one_of_each_group(spark, nothing, "").count() == 0


def test_rows_without_ids_are_judged_by_their_own_text(spark, tmp_path):
    # Invented texts: junk ones are full of symbols.
    good = [" ".join(f"word{i}x{k}." for k in range(60)) for i in range(80)]
    junk = [" ".join(f"%%$#{i}|{k}" for k in range(60)) for i in range(80)]
    rows = [(i, t) for i, t in enumerate(good[:70] + junk[:70])] + [(None, t) for t in good[70:] + junk[70:]] + [(0, junk[0])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(i, int(i < 70)) for i in range(1, 140)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS and sorted(r.text for r in kept.collect()) == sorted(good)


def test_all_stages_run_on_odd_rows_and_on_none(spark, odd, nothing, tmp_path):
    labels = odd.where("doc_id is not null").selectExpr("doc_id", "cast(doc_id % 9 > 0 as int) quality")
    for name, docs in (("odd", odd), ("nothing", nothing)):
        root = f"{tmp_path}/{name}"
        docs.write.parquet(f"{root}/documents.parquet")
        labels.write.parquet(f"{root}/labels.parquet")
        found = corpus_pipeline.run(spark, root)
        assert {"doc_id", "pieces", "n_pieces", "lossless"} <= set(found.columns)
        assert found.where("not lossless").count() == 0 and (found.count() > 0) == (name == "odd")


def test_secrets_are_gone_after_redaction(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(1, "password=hunter2hunter2 end", "en", "s", 0), (2, None, "en", "s", 0)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_secrets(spark, docs, "").collect()}
    assert found == {1: ("[secret] end", 12), 2: (None, None)}
