"""The corpus pipeline on a small folder of documents and labels."""

import random

import corpus_pipeline

WORDS = [a + b for a in "ba de ki lo mu na po ra su ti".split() for b in "ber dan kel mor nis pal rim sot tun vez".split()]


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    docs = [(i, text(120), "en", "ab"[i % 2]) for i in range(60)]
    docs += [(100 + i, docs[i][1] + " end", "en", "a") for i in range(5)] + [(200, text(10), "en", "a"), (201, None, None, None), (202, "", "en", "b")]
    docs.append((300, text(100) + " mail joe@example.com", "en", "c"))  # a made-up address
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near duplicates", "personal data", "source mix", "tokens"]
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in rows}
    assert ids <= {*range(60), 300} and len(ids) > 40 and len(rows) > len(ids)
    assert all(r.tokens and r.lossless for r in rows)
    assert all("[EMAIL]" in r.text for r in rows if r.doc_id == 300)
