"""Test the shared forward-backward and tokenization helpers against brute-force references."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm.arrays import lengths_to_offsets
from tillflow.llm.batches import sum_over_partitions
from tillflow.llm.chains import TimeMajorLayout
from tillflow.llm.tokens import NON_SPACE_BYTE_CLASSES, Tokens


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5])
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((14, 3))
    layout = TimeMajorLayout(lengths)
    scales = layout.forward(initial, transitions, layout.lay_out(emissions))[1][
        layout.slots
    ]
    posteriors, transition_counts = layout.marginals(
        initial, transitions, layout.lay_out(emissions)
    )
    expected_posteriors = np.zeros_like(emissions)
    expected_counts = np.zeros_like(transitions)
    for start, end in pairwise(np.unique(lengths_to_offsets(lengths))):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = initial[paths[:, 0]] * transitions[paths[:, :-1], paths[:, 1:]].prod(
            1
        )
        weights *= emissions[positions, paths].prod(1)
        assert np.isclose(scales[start:end].prod(), weights.sum())
        for path, path_prob in zip(paths, weights / weights.sum()):
            expected_posteriors[positions, path] += path_prob
            np.add.at(expected_counts, (path[:-1], path[1:]), path_prob)
    assert np.allclose(posteriors[layout.slots], expected_posteriors)
    assert np.allclose(transition_counts, expected_counts)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \n\x0b ", max_size=40), max_size=8))
def test_token_hashes_match_iff_tokens_are_equal(texts):
    tokens = Tokens.split(
        pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE_BYTE_CLASSES
    )
    words = [word for text in texts for word in text.encode().split()]
    assert tokens.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len({*words}) == len({*tokens.hashes()}) == len({*zip(words, tokens.hashes())})
    )


def test_sums_counts_across_partitions(spark):
    def accumulate(counts, batch):
        np.add.at(counts, batch["id"].to_numpy() % len(counts), 1)

    assert (
        sum_over_partitions(spark.range(0, 27_000, 1, 4), accumulate, 9000).tolist()
        == [3] * 9000
    )
