"""The language model's latent states and their training."""

import numpy as np
import pyarrow as pa

from eventide.llm.hmm import _words, build_vocabulary, count_words, token_lists, train


def test_usual_training_is_as_good_as_eight_states_and_six_rounds(spark):
    # Made-up languages: eight sets of words that never share a text.
    random = np.random.default_rng(3)
    texts = [" ".join(f"{'abcdefgh'[i % 8]}{k}" for k in random.integers(0, 12, 40)) for i in range(160)]
    vocabulary = build_vocabulary(count_words(spark.createDataFrame([(t,) for t in texts], "text string")))
    coded = [[vocabulary.symbol[w] for w in _words(t)] for t in texts]
    sequences = spark.createDataFrame([(c,) for c in coded], "symbols array<int>").coalesce(2).cache()
    usual, full = train(sequences, vocabulary), train(sequences, vocabulary, states=8, rounds=6)
    score = [m.log10_likelihood([np.array(c) for c in coded]).sum() for m in (usual, full)]
    assert len(usual.start) >= 8
    assert score[0] >= score[1] - 1e-6 * abs(score[1])


def test_tokens_of_many_texts_at_once():
    # Made-up texts: only ASCII white space separates words, and only A to Z are lower-cased.
    texts = ["Ab  cD\n", "", None, " \t\x0b", "É\x85B\xa0\x1cc \x0cd"]
    assert token_lists(pa.array(texts)).to_pylist() == [["ab", "cd", ""], [""], [""], [""], ["É\x85b\xa0\x1cc", "d", ""]]
