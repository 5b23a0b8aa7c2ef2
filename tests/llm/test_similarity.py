"""Near-duplicates against a comparison of all pairs, where lists of candidates are long and compared in blocks."""

import random

import pytest

from carelake.llm import similarity


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [3, 2048])
def test_long_candidate_lists(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "_BLOCK", block)
    # Made-up texts: one passage with more and more words replaced from either end, so that links form chains.
    draw = random.Random(5)
    passage = [f"w{i}" for i in range(60)]
    texts = [" ".join(passage[cut:] + [f"x{cut}y{i}" for i in range(cut)]) for cut in range(0, 24)]
    texts += [" ".join([f"z{cut}y{i}" for i in range(cut)] + passage[: 60 - cut]) for cut in range(1, 24, 2)]
    texts += [texts[3], None, "", " "]
    draw.shuffle(texts)
    sets = [shingles(t or "") for t in texts]
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(rows).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
