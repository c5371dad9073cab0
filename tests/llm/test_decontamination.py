"""Test benchmark decontamination against brute-force edit distances for every item and document."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallysheet.llm.corpus import read_table
from tallysheet.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    min_substring_edit_distance,
)
from tallysheet.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import values


def reference_substring_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_token != pattern_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["new"], ["new", words[index]]])
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(-1, 2), max_size=90),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [generate_text(n, size) for n, size in enumerate([10, 14, 25, 70])]
    texts = [
        f"{generate_text(n, rng.choice([0, 9]))} {apply_random_edits(item, rng.randint(0, 7), rng)} {generate_text(-n, n % 5)}"
        for n, item in enumerate(items * 30, start=100)
    ]
    items += ["la la la la la", "one", "", None, "?"]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 200,
        "la la",
        "la la la",
        items[0].upper().replace(" ", ",\n") + ". " + items[1],
    ]

    def find_expected_matches(text: str | None) -> list[tuple]:
        words = re.findall(r"\w+", (text or "").lower())
        patterns = [re.findall(r"\w+", item or "") for item in items]
        candidates = [
            (n, reference_substring_distance(pattern, words), len(pattern))
            for n, pattern in enumerate(patterns)
            if pattern
        ]
        return [match for match in candidates if match[1] <= match[2] // 5]

    expected = [
        (n, bool(matches), matches)
        for n, matches in enumerate(map(find_expected_matches, texts))
    ]
    assert 30 < sum(row[1] for row in expected) < 110
    items_with_duplicate = benchmark(spark, [*enumerate(items), (0, items[0])])
    assert (
        values(
            find_contamination(
                make_numbered_documents(spark, texts),
                items_with_duplicate,
                block_bytes=block_bytes,
            )
        )
        == expected
    )
    clean_docs = drop_contaminated(
        make_numbered_documents(spark, texts),
        items_with_duplicate,
        block_bytes=block_bytes,
    )
    assert values(clean_docs, "doc_id") == [
        (n,) for n, contaminated, _ in expected if not contaminated
    ]


def test_single_block_benchmark_avoids_join_and_shuffle(spark, capsys):
    drop_contaminated(
        make_numbered_documents(spark, ["some text"]),
        benchmark(spark, [(1, "an item")]),
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
        and "Exchange" not in plan
    )


def test_match_at_end_of_long_text_drops_only_that_row(spark):
    item = generate_text(1, 20)
    long_text = generate_text(2, 100_000)
    docs = documents(spark, [(1, f"{long_text} {item}"), (1, long_text), (None, None)])
    assert (
        values(drop_contaminated(docs, benchmark(spark, [(None, item)])))
        == values(docs)[:2]
    )


def test_cjk_text_uses_character_level_edit_distance(spark):
    item = "小明有三个苹果，他又买了五个，现在一共有几个？"
    texts = [
        f"练习题{item}答案是八个",
        f"请看{item.replace('明', '红').replace('，', '')}",
        "小明今天没有去学校，他在家里看书。",
    ]
    actual = find_contamination(
        make_numbered_documents(spark, texts), benchmark(spark, [(7, item)])
    )
    assert values(actual) == [
        (0, True, [(7, 0, 20)]),
        (1, True, [(7, 1, 20)]),
        (2, False, []),
    ]


def test_empty_tables(spark):
    assert values(
        find_contamination(
            make_numbered_documents(spark, ["text"]), benchmark(spark, [])
        )
    ) == [(0, False, [])]
    assert (
        values(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "text")]))
        )
        == []
    )


def test_detects_verbatim_items_in_sample_data(spark, sample_folder):
    docs, items = (
        read_table(spark, sample_folder, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        (doc.doc_id,) for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = set(
        values(
            benchmark_contamination(spark, sample_folder).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )
