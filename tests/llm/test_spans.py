"""Spans of secrets and personal data against direct scans. Keys and addresses are made up."""

import random
import re
import time

import pytest

from sojourn.llm import language, personal_data, secrets

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)


def direct(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    parts = [lambda: "é" * draw.randrange(9), lambda: " ", lambda: "%032x" % draw.getrandbits(128),
             lambda: "AKIA" + "".join(draw.choices("ABC123", k=draw.randrange(12, 20))),
             lambda: draw.choice(["Token", "api_key", "my password"]) + draw.choice(["= ", ":'", "=", " "]),
             lambda: "".join(draw.choices("abcXYZ019+/", k=draw.randrange(3, 40)))]
    return ["".join(draw.choice(parts)() for _ in range(draw.choice([5, 50, 3000]))) for _ in range(60)] + [None, ""]


def test_secrets_equal_a_direct_scan(spark, texts):
    docs = spark.createDataFrame([(i, x, "k", "r", 1) for i, x in enumerate(texts)],
                                 "doc_id long, text string, known string, runs string, secrets int")
    found = secrets.with_secrets(docs, secrets.train_log_odds(secrets.labelled_runs(docs)))
    assert found.columns == docs.columns
    for row in found.collect():
        known = [(s.start, s["rank"], s.end) for s in row.secrets if s["rank"] < 3]
        assert known == direct(texts[row.doc_id])
        assert not any(a < s.end and s.start < b for s in row.secrets if s["rank"] == 3 for a, _, b in known)


def test_time_grows_with_the_text(spark):
    taken = []
    for count in (4000, 4000, 16000):
        text = " ".join("%032x" % (i * 7919**8 % 2**128) for i in range(count))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        (row,) = secrets.with_secrets(docs, [0.1] * 69**2).collect()
        taken.append(time.perf_counter() - start)
        assert len(row.secrets) == count
    assert taken[2] < 10 * taken[1] + 5


def test_spans_apart_equal_all_pairs():
    draw = random.Random(9)
    for _ in range(300):
        known, spans = (sorted((a := draw.randrange(60), 0, a + draw.randrange(1, 9)) for _ in range(draw.randrange(7)))
                        for _ in range(2))
        assert personal_data.apart(spans, known) == [
            x for x in spans if not any(a < x[2] and x[0] < b for a, _, b in known)]


def test_letters_beyond_the_basic_plane():
    assert len(language.trigrams("\U00010330\U00010331")[0]) and not len(language.trigrams("1 \U0001F600")[0])
