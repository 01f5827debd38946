from collections import Counter

import numpy as np
import pytest

from epiloom.llm import queries, set_sketch
from epiloom.llm.near_dedup import flag_near_duplicates
from epiloom.llm.set_sketch import JointLikelihood, sketch
from epiloom.llm.shingles import SimilarityConfig
from tests.comparing import bag
from tests.llm.brute_force import find_connected_components, get_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts,
)


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return sketch(np.cumsum([0, *map(len, sets)]), np.concatenate(sets))


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, shape, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(3000)
    singleton, small, large, union, empty = compute_sketches(
        *np.split(elements, [1, 40]), elements, elements[:0]
    )
    assert np.array_equal(
        set_sketch.merge(set_sketch.merge(singleton, small), large), union
    )
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(("shared", "reaches"), [(50, False), (85, True), (95, True)])
def test_joint_likelihood_estimates_jaccard_similarity(shared, reaches):
    unions = random_elements(200, 100)
    n_left_only = (100 - shared) // 3
    left = unions[:, : shared + n_left_only]
    right = unions[:, n_left_only:]
    sizes = (np.full(200, side.shape[1]) for side in (left, right))
    likelihood = JointLikelihood(
        compute_sketches(*left), compute_sketches(*right), *sizes
    )
    assert likelihood.estimate().mean() == pytest.approx(shared / 100, abs=0.01)
    assert likelihood.estimate().std() < 0.035
    assert (likelihood.may_reach(0.85, 1e-6) == reaches).all()


def test_components_match_brute_force_for_clusters_chains_and_edge_cases(spark):
    original = generate_text(150, 1)
    chain_words = generate_text(400, 2).split()
    boundary_text = generate_text(24, 3)
    long_text = generate_text(9000, 4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "two words", "äöü", "ÄÖÜ"),
        *(replace_random_words(original, 1 + seed % 4, seed) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        # The truncated texts share 16 of 20 shingles (exactly the threshold) and 15 (just below).
        *(
            boundary_text,
            boundary_text.rsplit(" ", 4)[0],
            boundary_text.split(" ", 5)[5],
        ),
        *(
            long_text,
            replace_random_words(long_text, 50, 5),
            *[generate_text(40, 6)] * 30,
        ),
    ]
    texts = dict(zip(range(90, -90, -1), texts))
    component_ids = find_connected_components(texts, 5, "0.8")
    expected = Counter(
        (
            doc_id,
            len(get_shingles(text, 5)),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
            "first",
        )
        for doc_id, text in texts.items()
    )
    edge_case_rows = [
        (None, "p q"),
        (500, "P Q"),
        (500, "P Q"),
        (500, "r s"),
        (499, "r s"),
        (None, "t"),
    ]
    edge_case_results = [
        (500, False),
        (500, True),
        (500, True),
        (499, False),
        (499, True),
        (None, True),
    ]
    expected.update(
        (row[0], 1, *result, "first")
        for row, result in zip(edge_case_rows, edge_case_results)
    )

    docs = documents(spark, [*texts.items(), *edge_case_rows], "id", "first", "kept")
    result = flag_near_duplicates(docs, SimilarityConfig(), block_nodes=12)
    assert (
        bag(result.select("doc_id", "n_shingles", "component_id", "kept", "first"))
        == expected
    )


def test_near_duplicate_groups_matches_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    assert bag(queries.near_duplicate_groups(spark, corpus_dir)) == Counter(
        (
            doc_id,
            len(get_shingles(texts[doc_id], 3)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in find_connected_components(texts, 3, "0.85").items()
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
