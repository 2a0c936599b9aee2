"""Word pairs, similar texts, guessed lemmas and report intervals against plain computations."""

import random

import numpy as np
import pytest
from newsprism.operators.lemma_rules import guess_lemmas, learn_endings


def test_lemmas_follow_the_longest_known_ending(spark):
    lexicon = [("casas", "casa"), ("rosas", "rosa"), ("cursos", "curso"), ("nacoes", "nacao"), ("licoes", "licao"), ("mes", "mes"), ("fim", "fim"), ("fui", "ir"), ("", "x")]
    endings = learn_endings(spark.createDataFrame(lexicon, "form STRING, lemma STRING"))
    words = spark.createDataFrame([(w,) for w in ["mesas", "acoes", "jardim", "casas", "xyz", "s", "fui", "mesas"]], "word STRING")
    got = {r.word: r.guess for r in guess_lemmas(words, endings).collect()}
    assert got == {"mesas": "mesa", "acoes": "acao", "jardim": "jardim", "casas": "casa", "xyz": "xyz", "s": "s", "fui": "ir"}
