"""Tests for data mixing: targets against iterative reallocation, schedule invariants, round trip."""

import math
from collections import Counter, defaultdict

import pytest

from clickloom.llm.mixing import MixSettings, golden_stride, plan_mix
from clickloom.llm.queries import plan_weighted_mix
from tests.llm.corpus import create_df, generate_words, tokenize
from tests.support import run_jobs_concurrently

SCHEMA = "doc_id bigint, source string, text string, size string"
WEIGHTS = {"big": 1.0, "mid": 2.0, "small": 5.0, None: 1.0, "blank": 3.0, "muted": 0.0}
SETTINGS = MixSettings(budget=1.1, block_words=50)

SOURCES = (
    ["big"] * 120 + ["mid"] * 50 + ["small"] * 4 + [None] * 40 + ["muted", "unlisted"]
)
ROWS = [
    *[
        (n, source, " " + " \n".join(generate_words(n, n % 90)), "x")
        for n, source in enumerate(SOURCES)
    ],
    (900, "big", " ".join(generate_words(900, 20_000)), "x"),
    (None, "small", "no id", "x"),
    (901, "blank", None, "x"),
]


def expected_source_targets(sizes, weights, budget):
    targets, pending = dict.fromkeys(sizes, 0), {s for s in sizes if weights.get(s)}
    while pending:
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[s] for s in pending
        )
        capped = {s for s in pending if words_per_weight * weights[s] > 2 * sizes[s]}
        targets |= {
            s: min(words_per_weight * weights[s], 2 * sizes[s])
            for s in capped or pending
        }
        pending = pending - capped if capped else set()
    return targets


def source_sizes():
    sizes = Counter()
    for _, source, text, _ in ROWS:
        sizes[source] += len(tokenize(text))
    return sizes


@pytest.fixture(scope="module")
def result(spark, cramped):
    def run_mix(session, rows):
        docs_df = create_df(session, rows, SCHEMA)
        plan = plan_mix(
            docs_df,
            create_df(session, WEIGHTS.items(), "source string, weight double"),
            SETTINGS,
        )
        segments = plan.texts(docs_df).orderBy("slot", "slot_offset").collect()
        return sorted(plan.usage().collect(), key=repr), segments

    return run_jobs_concurrently(
        spark,
        {
            "plain": lambda: run_mix(spark, ROWS),
            "reordered, with repeats": lambda: run_mix(
                cramped, [*reversed(ROWS), *ROWS[:9]]
            ),
            "empty": lambda: run_mix(spark, []),
            "in turn": lambda: plan_weighted_mix(
                create_df(spark, ROWS, SCHEMA)
            ).documents.collect(),
        },
    )


def test_sources_meet_targets_using_each_document_at_most_twice(result):
    usage, _ = result("plain")
    sizes = source_sizes()
    targets = expected_source_targets(sizes, WEIGHTS, 1.1 * sizes.total())
    assert 0 < targets["big"] < sizes["big"] and targets["small"] == 2 * sizes["small"]
    assert len(usage) == len(ROWS)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in usage if row.source == source)
        assert sampled_words == pytest.approx(target, abs=0.5)
    assert all(
        row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        for row in usage
    )


def test_slots_hold_equal_blocks_and_interleave_sources_proportionally(result):
    slots = defaultdict(list)
    for segment in result("plain")[1]:
        assert segment.slot_offset == sum(
            previous.words for previous in slots[segment.slot]
        )
        slots[segment.slot].append(segment)
    assert list(slots) == list(range(len(slots)))
    slot_sources = [segments[0].source for segments in slots.values()]
    assert all(
        len({segment.source for segment in segments}) == 1
        for segments in slots.values()
    )
    partial_block_sources = [
        segments[0].source
        for segments in slots.values()
        if sum(segment.words for segment in segments) != 50
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for source, block_count in Counter(slot_sources).items():
        assert all(
            abs(slot_sources[:n].count(source) - n * block_count / len(slot_sources))
            < 4
            for n in slots
        )


def test_segments_reconstruct_document_text_per_epoch(result):
    texts = {row[0]: row[2] for row in ROWS}
    reconstructed = defaultdict(str)
    for segment in result("plain")[1]:
        assert len(tokenize(segment.text)) == segment.words and segment.size == "x"
        reconstructed[segment.doc_id, segment.epoch] += segment.text
    assert all(
        texts[doc_id].startswith(text) for (doc_id, _), text in reconstructed.items()
    )
    assert (
        sum(text != texts[doc_id] for (doc_id, _), text in reconstructed.items()) <= 1
    )
    first_epoch_ids, second_epoch_ids = (
        [
            doc_id
            for doc_id, epoch in reconstructed
            if epoch == e and doc_id in range(120, 170)
        ]
        for e in (0, 1)
    )
    assert (
        sorted(first_epoch_ids)
        == sorted(second_epoch_ids)
        != first_epoch_ids
        != second_epoch_ids
    )


def test_mix_is_deterministic_and_handles_empty_input(result):
    assert result("reordered, with repeats") == result("plain")
    assert result("empty") == ([], [])


def test_source_weights_cycle_in_name_order_with_nulls_last(result):
    names = ["big", "blank", "mid", "muted", "small", "unlisted", None]
    sizes = source_sizes()
    expected = expected_source_targets(
        sizes, dict(zip(names, [3, 1, 2, 3, 1, 2, 3])), 1.5 * sizes.total()
    )
    assert {row.source: row.target for row in result("in turn")} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 30_030, 2**40])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1
