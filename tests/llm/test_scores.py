"""Token counts, the quality model and the language model on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from aftermath.llm.language_model import KNOWN, OUTSIDE, count_words, learn_vocabulary, log_chances, pseudo_likelihood, train, word_classes
from aftermath.llm.quality import fit, quality_scores
from aftermath.llm.token_counts import PieceCounter, count_tokens, read_vocabulary
from aftermath.llm.wordhash import text_bytes, words
from corpus import frame, odd_rows, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def reference(vocabulary):
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return tokenizer


def test_counts_are_those_of_the_tokenizer(spark):
    slow = reference(read_vocabulary(PATH))
    count = lambda t: len(slow.encode(t or "", add_special_tokens=False).ids)
    got = {(r.doc_id, r.n_tokens) for r in count_tokens(frame(spark), PATH).collect()}
    assert got == {(r[0], count(r[1])) for r in odd_rows()}
    counter = PieceCounter(read_vocabulary(PATH))
    for text in [" a", "a ", "a  b", "  ", "line\nbreak", "日本語日本語", "\x01\x02x\x03", "naïve café", "aaaaaaaaaaaaaaaa", "x" * 300]:
        assert counter.count(text) == count(text), text


def test_ties_are_broken_as_in_the_tokenizer():
    some = random.Random(2)
    pieces = ["<unk>", "▁", *{"".join(some.choices("ab▁"[:2], k=k % 4 + 1)) for k in range(30)}]
    vocabulary = [(p, -float(some.randrange(1, 4))) for p in pieces]
    counter, slow = PieceCounter(vocabulary), reference(vocabulary)
    for _ in range(500):
        text = "".join(some.choices("abbac ", k=some.randrange(12)))
        assert counter.count(text) == len(slow.encode(text, add_special_tokens=False).ids), text


def test_quality_is_learned_from_texts(spark):
    good = [prose(k, 60 + k) for k in range(150)]
    bad = [t.replace(" ", "$$$ ") if k % 2 else t[:30] + " menu | home | news |" * 9 for k, t in enumerate(prose(k, 60 + k) for k in range(150, 300))]
    docs = frame(spark, [(k, t, *[None] * 5) for k, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300) if k % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores, model = quality_scores(docs, labels)
    held_out = [r for r in scores.collect() if r.doc_id % 3 == 0]
    assert np.mean([r.predicted == (r.doc_id < 150) for r in held_out]) > 0.97 and len(model.pairs) == 5
    odd, _ = quality_scores(frame(spark), labels.limit(0))
    assert {(r.score, r.predicted) for r in odd.collect()} == {(0.5, 1)} and odd.count() == len(odd_rows())
    assert quality_scores(docs.limit(0), labels)[0].count() == 0


def test_pairs_learn_what_single_figures_cannot():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs and np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_natural_order_scores_higher(spark):
    some = random.Random(1)
    chain = lambda n: " ".join(f"{a} {b} {c}" for a, b, c in (some.choice([("the", "old", "house"), ("we", "walk", "home"), ("it", "was", "late")]) for _ in range(n)))
    texts = [chain(60) for _ in range(200)]
    shuffled = [" ".join(some.sample(t.split(), 180)) for t in texts[:20]]
    docs = frame(spark, [(k, t, *[None] * 5) for k, t in enumerate([*texts, *shuffled, None, ""])])
    scores = {r.doc_id: r for r in pseudo_likelihood(docs).collect()}
    assert np.mean([scores[k].per_word > scores[200 + k].per_word for k in range(20)]) > 0.9
    assert scores[220].n_words == 0 and scores[221].log_likelihood == 0 and scores[221].per_word is None
    assert pseudo_likelihood(frame(spark)).count() == len(odd_rows()) and pseudo_likelihood(docs.limit(0)).count() == 0


def test_every_word_has_its_own_chance(spark):
    # Frequent words, and 600 rarer ones that share four endings; each of these is as frequent as its number says.
    some = random.Random(5)
    rare = [f"w{k}{end}" for k in range(150) for end in ("ing", "ous", "ter", "est")]
    pool = [f"top{k}" for k in range(KNOWN)] * 60 + [w for k, w in enumerate(rare) for _ in range(1 + k % 7)]
    texts = [" ".join(some.choices(pool, k=120)) for _ in range(120)]
    docs = frame(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)])
    counts = Counter(w for t in texts for w in t.split())
    vocabulary = learn_vocabulary(count_words(docs.select("text")))
    parameters = train(docs.select("text"), vocabulary.known)

    listed = sorted(counts)
    found = words(*text_bytes(pa.array([" ".join(listed)])), lower=True)
    of_class = dict(zip(listed, word_classes(found, vocabulary.known).tolist()))
    totals = Counter()
    for w in listed:
        totals[of_class[w]] += counts[w]

    def chances(text, k):
        """The chance of every word at place ``k``, by the definition."""
        own = text.split()
        around = [of_class[own[k + g]] if 0 <= k + g < len(own) else OUTSIDE for g in (-2, -1, 1, 2)]
        chance = log_chances(np.array([around]), parameters)[0]
        return {w: chance[of_class[w]] + np.log(counts[w] / totals[of_class[w]]) for w in listed}

    at, around = chances(texts[0], 3), [of_class[texts[0].split()[k]] for k in (1, 2, 4, 5)]
    assert len({round(at[w], 6) for w in listed if w.endswith("ing")}) > 3
    of_all = np.exp(log_chances(np.array([around]), parameters)[0])
    assert np.isclose(sum(np.exp(v) for v in at.values()), of_all[list(set(of_class.values()))].sum()) and np.isclose(of_all.sum(), 1)
    want = [sum(chances(t, k)[w] for k, w in enumerate(t.split())) for t in texts[:3]]
    for carried in (1 << 18, 300):  # with the shares of all words at hand, or of some
        assert len(learn_vocabulary(count_words(docs.select("text")), carried).carried) <= carried
        got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(docs, carried=carried).collect()}
        assert np.allclose([got[k] for k in range(3)], want, rtol=1e-4), carried
