"""What the language model learns from when labelled texts are missing or mostly copies."""

from ledgerwatch.llm import language_crf


def test_nothing_to_learn_from_leaves_all_texts_undetermined(spark):
    rows = spark.createDataFrame([(1, True, "some words"), (2, False, None)], "doc_id long, held_out boolean, text string")
    for texts in ([], [("", "aa")]):
        found = language_crf.predict(rows, language_crf.fit(texts)).collect()
        assert len(found) == 2 and (texts or {r["lang_pred"] for r in found} == {"und"})


def test_copies_do_not_crowd_out_other_texts(spark):
    rows = [("copied text", "aa")] * 500 + [(f"text {k}", "aa") for k in range(30)] + [("only text", "bb")] * 40
    found = language_crf.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), 40)
    assert sorted(found) == sorted(set(rows))
