import os
import random
from collections import Counter

import pytest

from octgrove.llm import line_dedup
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    documents,
    make_edge_case_documents,
)


def is_within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(os.path.commonprefix([left, right]))
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(left) == len(right)) :]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edit(line, rng):
    pos = rng.choice(
        [0, len(line) // 2, len(line) - 1, len(line), rng.randint(0, len(line))]
    )
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


def test_duplicate_lines_match_brute_force(spark, either_limits):
    rng, lines = random.Random(0), []
    for length in (1, 2, 3, 9, 31, 32, 33, 64, 65, 66, 67, 130, 700, 3300):
        variants = ["".join(rng.choices("abé", k=length))]
        for _ in range(16):
            variants.append(apply_random_edit(rng.choice(variants), rng))
        lines += rng.sample(variants, 13)
    rng.shuffle(lines)
    expected = Counter()
    for index, line in enumerate(lines):
        if line and any(
            other and is_within_one_edit(line, other) for other in lines[:index]
        ):
            expected[*divmod(index, 5), int(line not in lines[:index])] += 1
    rows = [
        (start // 5, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    assert (
        collect_row_counts(
            line_dedup.find_duplicate_lines(documents(spark, rows[::-1]))
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_edits, either_limits",
    [(2, "tight limits"), (3, "default limits")],
    indirect=["either_limits"],
)
def test_higher_max_edits_match_brute_force(spark, max_edits, either_limits):
    rng, lines = random.Random(max_edits), []
    for length in (1, 2, 4, 5, 9, 30, 31, 32, 33, 70):
        variants = ["".join(rng.choices("abé", k=length))]
        for _ in range(60):
            variants.append(apply_random_edit(rng.choice(variants[-4:]), rng))
        lines += filter(None, rng.sample(variants, 14))
    rng.shuffle(lines)
    expected = Counter()
    for index, line in enumerate(lines[1:], 1):
        min_distance = min(edit_distance(line, other) for other in lines[:index])
        if min_distance <= max_edits:
            expected[index, 0, min_distance] += 1
    assert {edits for *_, edits in expected} == set(range(max_edits + 1))
    assert (
        collect_row_counts(
            line_dedup.find_duplicate_lines(
                documents(spark, enumerate(lines)), max_edits
            )
        )
        == expected
    )


def test_two_edit_dedup_handles_edge_cases_and_long_periodic_lines(spark):
    long_line = "long" * 50_000
    near_duplicate = long_line[:7] + long_line[8:177_777] + "!" + long_line[177_777:]
    distinct_line = long_line[:-9] + "???" + long_line[-6:]
    docs = documents(
        spark,
        [*make_edge_case_documents(), (950, near_duplicate), (951, distinct_line)],
    )
    expected = documents(spark, [*make_edge_case_documents(), (951, distinct_line)])
    assert collect_row_counts(
        line_dedup.drop_duplicate_lines(docs, max_edits=2)
    ) == collect_row_counts(expected)


def test_keeps_first_occurrence_and_all_blank_lines(spark):
    rows = [
        (2, "page 2 of 9\n\nown words\n\nab cd\nown words"),
        (1, "page 1 of 9\n\nba cd"),
        (3, "own words\n "),
    ]
    docs = documents(spark, rows)
    assert sorted(line_dedup.dedup_lines(docs).collect()) == [
        (1, rows[1][1], 0, 0),
        (2, "\nown words\n\nab cd", 2, 1),
        (3, " ", 1, 0),
    ]
    deduped = sorted(line_dedup.drop_duplicate_lines(docs, max_edits=0).collect())
    assert deduped == [
        (*rows[1], *CONFLICTING_COLUMN_NAMES),
        (2, "page 2 of 9\n\nown words\n\nab cd", *CONFLICTING_COLUMN_NAMES),
    ]


def test_keeps_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = "long" * 50_000
    near_duplicate = long_line[:77_777] + long_line[77_778:]
    distinct_line = long_line[:-9] + "!!" + long_line[-7:]
    docs = documents(
        spark,
        [*make_edge_case_documents(), (950, near_duplicate), (951, distinct_line)],
    )
    expected = documents(spark, [*make_edge_case_documents(), (951, distinct_line)])
    assert collect_row_counts(
        line_dedup.drop_duplicate_lines(docs)
    ) == collect_row_counts(expected)


def test_deduplicates_skewed_input_of_templated_lines(spark):
    text_expr = "if(id % 3 = 0, 'you are visitor ' || lpad(id div 3, 4, '0'), sha(string(id))) AS text"
    docs = spark.range(9000).selectExpr("id AS doc_id", text_expr)
    assert line_dedup.drop_duplicate_lines(docs).count() == 6001


@pytest.mark.parametrize("max_edits", [1, 2])
def test_empty_input(spark, max_edits):
    assert line_dedup.dedup_lines(documents(spark, []), max_edits).count() == 0


def test_rejects_negative_max_edits(spark):
    with pytest.raises(ValueError, match="max_edits"):
        line_dedup.dedup_lines(documents(spark, []), max_edits=-1)
