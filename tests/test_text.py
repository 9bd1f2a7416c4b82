"""Chunking laws and the hashed term encoder."""

import hashlib
import random
import re

import numpy as np
import pytest
import regex
from cairn.operators import retrieval as rt


def _nonspace(s):
    return re.sub(r"\s", "", s)


def test_embedding_matches_python(spark):
    texts = ["Hola, hola MUNDO 42", "", None, "Agua potable: pH 7,1 — ﬁltro"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r["id"]: np.array(r["vector"]) for r in rt.embed(df).collect()}
    for i, t in enumerate(texts):
        v = np.zeros(256)
        for tok in regex.findall(r"[\p{L}\p{Nd}]+", (t or "").lower()):
            v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 256] += 1
        n = np.linalg.norm(v)
        expected = v / n if n else v
        assert np.allclose(got[i], expected, atol=1e-6)
