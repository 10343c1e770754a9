"""The whole pipeline on invented documents whose fate is known."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwise.session import fresh_work_path

# Names that the stages use for columns of their own
CLASHING = ["name", "cell", "quota", "base", "spans", "score", "items", "end", "copy", "shard", "row", "others",
            "n_words", "n_hit", "kept_id", "hits", "class", "text_hash"]


@pytest.fixture(scope="module")
def kept(spark):
    draw = random.Random(5)
    syllables = ["ta", "re", "mo", "li", "sun", "ver", "ko", "pan", "del", "ri"]
    words = ["".join(draw.choices(syllables, k=3)) for _ in range(3000)]

    def prose(length):
        return " ".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(length // 12))

    item, passage = prose(60), prose(60)
    documents = {i: prose(240) for i in range(200)}
    documents |= {i: "$$$ ### 0000 !!!! " * 60 + str(i) for i in range(200, 260)}         # junk
    documents[300] = documents[10]                                                        # exact copy
    documents[301] = documents[11].rsplit(" ", 3)[0]                                      # near copy
    documents[302], documents[303] = prose(240) + " " + passage, passage + " " + prose(240)  # shared passage
    documents[304] = prose(120) + " " + item                                              # benchmark text
    folder = fresh_work_path(spark, "pipeline-test")
    table = spark.createDataFrame([(i, text, "en", f"s{i % 3}") for i, text in documents.items()],
                                  "doc_id long, text string, lang string, source string")
    table.select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING)) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(260)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return documents, passage, {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}


def test_only_what_should_go_is_gone(kept):
    documents, passage, rows = kept
    assert not {*range(200, 260), 300, 301, 304} & set(rows)
    # The mix may leave out documents of a source that it takes less of than there is
    assert len(rows) > 150
    assert all(row.text == documents[i] for i, row in rows.items() if i != 303)
    assert 303 not in rows or passage not in rows[303].text


def test_extra_columns_keep_their_values(kept):
    for i, row in kept[2].items():
        assert [row[c] for c in CLASHING] == [f"{c}{i}" for c in CLASHING]
