"""The corpus pipeline on small tables whose result can be worked out by hand.

Insults and credentials below are made up for this test.
"""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_pipeline_keeps_one_of_each_and_masks_secrets(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    random.seed(9)
    prose = lambda n=60: " ".join("".join(random.choice("etaoinshr") for _ in range(6)) for _ in range(n))
    rows = [(i, prose() + " grubby" * (i % 4 == 0)) for i in range(200)]
    long, secret = prose(200), prose()
    rows += [(1000, long), (1001, long.replace(" ", "\n")), (1002, long + " end"), (1003, long + "  "),  # copies of each other
             (1004, secret + " password = hunter2222 " + prose()), (1005, None), (1006, "")]
    unique = prose()
    rows += [(7, unique), (7, rows[9][1] + " end"), (None, prose())]  # an id twice, once on a near copy; no id
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [r.text for r in got]
    assert not any("grubby" in (t or "") for t in texts)
    # The longest of the equal texts, 1003, stays and then gives way to its near copy 1002; 9 gives way to a row of id 7.
    calm = {i for i in range(200) if i % 4} - {9}
    assert {r.doc_id for r in got} == calm | {1002, 1004, None, 1005}
    assert unique in texts and rows[-1][1] in texts and rows[9][1] + " end" in texts
    masked = next(r.text for r in got if r.doc_id == 1004)
    assert "hunter" not in masked and masked.startswith(secret)
    assert len({(r.bucket_length, r.batch, r.place) for r in got}) == len(got)
