"""Tests for conversation repair against an exhaustive search over audits. All chat turns here are synthetic."""

import hashlib
import itertools
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from marketmood.llm import audit_trail, queries
from marketmood.llm.audit_trail import AuditTrail
from marketmood.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from marketmood.llm.turn_edits import EditCosts, RepairPlanner
from tests.helpers import assert_same_rows, assert_scalable_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"
TURN_CODES_STRATEGY = st.lists(
    st.tuples(st.sampled_from("suuaax"), st.sampled_from("---bdt")).map("".join),
    max_size=40,
)


def apply_audit(rows, faults, audit):
    """Apply an audit's edits and return the cost and repaired turns, or None if the audit is invalid."""
    cost = 0
    result = []
    remaining = iter(zip(rows, faults, strict=True))
    for edit in audit:
        (role, text), fault = (("", ""), None) if edit == "I" else next(remaining)
        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit]
        if edit != "D":
            if fault in ("blank", "duplicate"):
                return None
            expected_role = (
                "assistant" if result and result[-1][0].startswith("u") else "user"
            )
            result.append((role if edit == "K" else expected_role, text))
            cost += 5 * (fault == "truncated")
    return (
        (cost, result)
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in result))
        else None
    )


def brute_force_best_audit(rows, faults):
    candidates = itertools.product(
        *[["K", "R", "D", "IK", "IR", "ID"]] * len(rows), ["", "I", "II"]
    )
    return min(
        (result[0], audit)
        for audit in map("".join, candidates)
        if (result := apply_audit(rows, faults, audit))
    )


def reference_best_audit(rows, faults):
    """Return the minimum (cost, audit) by dynamic programming over suffixes, comparing full audit strings."""

    @cache
    def solve_suffix(index, last_role, num_inserted):
        expected_role = "a" if last_role == "u" else "u"
        candidates = [(0, "")] if index == len(rows) and last_role in "^a" else []
        edits = (
            []
            if num_inserted == 2
            else [("I", 5, index, expected_role, num_inserted + 1)]
        )
        if index < len(rows):
            edits.append(("D", 2, index + 1, last_role, 0))
            if faults[index] not in ("blank", "duplicate"):
                penalty = 5 * (faults[index] == "truncated")
                role = rows[index][0][:1]
                edits.append(("R", 1 + penalty, index + 1, expected_role, 0))
                if role == expected_role or (last_role, role) == ("^", "s"):
                    edits.append(("K", penalty, index + 1, role, 0))
        candidates += [
            (cost + suffix[0], edit + suffix[1])
            for edit, cost, *state in edits
            if (suffix := solve_suffix(*state))
        ]
        return min(candidates, default=None)

    for index in reversed(range(len(rows))):
        solve_suffix(index, "^", 0)
    return solve_suffix(0, "^", 0)


def find_first_fault(role, text, previous_turns):
    fault_flags = (
        not text.strip(WHITESPACE),
        (role, text) in previous_turns,
        text.rstrip(WHITESPACE)[-1:] not in ".!?",
    )
    return next(itertools.compress(FAULTS, fault_flags), None)


def reference_report(turns):
    report = []
    turns_with_id = [row for row in turns if row[0] is not None]
    filled = [
        (conv_id, turn, *(" " if value is None else value for value in values))
        for conv_id, turn, *values in turns_with_id
    ]
    ordered = sorted(
        (conv_id, turn is not None, turn or 0, role, text)
        for conv_id, turn, role, text in filled
    )
    for conv_id, group in itertools.groupby(ordered, lambda row: row[0]):
        group = list(group)
        rows, turn_numbers = [row[3:] for row in group], {
            row[2] for row in group if row[1]
        }
        faults = [
            find_first_fault(*row, rows[:index]) for index, row in enumerate(rows)
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in itertools.pairwise(rows)
        )
        cost, audit = reference_best_audit(rows, faults)
        digest = hashlib.sha256(
            "\n".join(map(":".join, apply_audit(rows, faults, audit)[1])).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *map(faults.count, FAULTS),
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report


def generate_edge_case_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = ["", None, " \t\x0b", "cut off", "Done. \n", "Why?", "no ", "漢字 🙂!"]
    texts += [f"Line {number}." for number in range(30)]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, max_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(num_conversations)]
        for _ in range(rng.randint(1, max_turns))
    ]


def decode_turn_codes(turn_codes):
    faults_by_code = {fault[0]: fault for fault in FAULTS}
    return [(role, "") for role, _ in turn_codes], [
        faults_by_code.get(fault_code) for _, fault_code in turn_codes
    ]


@pytest.mark.parametrize("modulus", [audit_trail.HASH_MODULUS, 3, 1])
def test_audit_trails_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audit_trail, "HASH_MODULUS", modulus)
    rng, trails = random.Random(0), [AuditTrail()]
    for _ in range(150):
        trails.append(
            rng.choice(trails[-9:]).extended(rng.choices([1, 2], k=rng.randrange(4)))
        )
    for first, second in itertools.product(trails, repeat=2):
        assert (first < second) == (first.symbols() < second.symbols())


def test_comparing_long_audit_trails_needs_few_ancestor_lookups(monkeypatch):
    common_prefix = AuditTrail().extended([7] * 5_000)
    first, second = (
        common_prefix.extended([symbol, *[7] * 5_000]) for symbol in (1, 2)
    )
    assert first < second
    calls = []
    original_ancestor = AuditTrail._ancestor
    monkeypatch.setattr(
        AuditTrail,
        "_ancestor",
        lambda trail, level: calls.append(level) or original_ancestor(trail, level),
    )
    assert not second < first and len(calls) < 60


@settings(max_examples=150, deadline=None, database=None)
@given(TURN_CODES_STRATEGY.map(lambda turn_codes: turn_codes[:4]))
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(turn_codes):
    assert RepairPlanner(EditCosts()).repair("".join(turn_codes))[
        :2
    ] == brute_force_best_audit(*decode_turn_codes(turn_codes))


@settings(max_examples=300, deadline=None, database=None)
@given(TURN_CODES_STRATEGY.filter(len), st.integers(1, 7))
def test_repair_in_parts_matches_whole_conversation_repair(turn_codes, part_size):
    planner = RepairPlanner(EditCosts())
    parts = [
        "".join(turn_codes[start : start + part_size])
        for start in range(0, len(turn_codes), part_size)
    ]
    boundary_states = planner.borders([planner.crossings(part) for part in parts])
    costs, audits, *_ = zip(
        *map(planner.repair, parts, boundary_states, boundary_states[1:]), strict=True
    )
    assert (sum(costs), "".join(audits)) == reference_best_audit(
        *decode_turn_codes(turn_codes)
    )


def test_repairs_example_with_default_and_custom_costs(table):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And then"),
    ]
    turns = table(
        [
            (7, turn, *message)
            for turn, message in zip((0, 1, 1, 2, 5), messages, strict=True)
        ],
        TURNS_SCHEMA,
    )
    [part] = repair_conversations(turns).collect()
    assert [turn.fault for turn in part.turns] == [
        None,
        None,
        "duplicate",
        None,
        "truncated",
    ]
    assert (part.audit, part.cost, part.repaired) == (
        "KKDRD",
        5,
        [*messages[:2], ("assistant", "Hello.")],
    )
    assert summarize_repairs(repair_conversations(turns)).first()[:6] == (
        7,
        2,
        0,
        1,
        1,
        3,
    )

    [part] = repair_conversations(
        turns, EditCosts(rerole=9, delete=9, insert=1, truncated=0)
    ).collect()
    assert part.audit == "KKDIKIKI" and part.repaired[2:4] == [
        ("assistant", ""),
        messages[3],
    ]


@pytest.mark.parametrize("part_turns", [2_048, 4])
def test_edge_case_rows_match_reference(table, part_turns):
    rows = [
        *generate_edge_case_turns(1, 120, 14),
        (500, 1, "user", "long " * 200_000 + "."),
        (500, 2, "assistant", "Yes."),
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "fault", "turns", "audit", "count", "position"], lit("x")
    )
    report = summarize_repairs(
        repair_conversations(
            table(rows, TURNS_SCHEMA).withColumns(conflicting_columns),
            part_turns=part_turns,
        )
    )
    assert_scalable_plan(report)
    assert_same_rows(report, reference_report(rows))


def test_conversation_with_many_duplicates_is_split_into_bounded_parts(
    table, set_broadcast_budget
):
    set_broadcast_budget(0)
    rows = [*generate_edge_case_turns(2, 3, 400), *[(1, 5, "user", "Again?")] * 600]
    parts = repair_conversations(
        table(rows, TURNS_SCHEMA).repartition(3), part_turns=50
    )
    assert parts.agg(F.max(size("turns"))).first()[0] == 50
    assert_same_rows(summarize_repairs(parts), reference_report(rows))


def test_repaired_turns_are_numbered_consecutively_across_parts(table):
    rows = generate_edge_case_turns(3, 60, 20)
    turns = sorted(
        explode_repaired_turns(
            repair_conversations(table(rows, TURNS_SCHEMA), part_turns=6)
        ).collect()
    )
    for conv_id, *_, audit, digest in reference_report(rows):
        conv_turns = [turn for turn in turns if turn.conv_id == conv_id]
        assert [(turn.turn, turn.edit) for turn in conv_turns] == list(
            enumerate(audit.replace("D", ""))
        )
        assert (
            hashlib.sha256(
                "\n".join(f"{turn.role}:{turn.text}" for turn in conv_turns).encode()
            ).hexdigest()
            == digest
        )


def test_empty_input_returns_no_rows(table):
    assert (
        explode_repaired_turns(repair_conversations(table([], TURNS_SCHEMA))).count()
        == 0
    )
    assert summarize_repairs(repair_conversations(table([], TURNS_SCHEMA))).count() == 0


def test_conversation_audits_query_matches_reference(spark, data_dir):
    turns = queries.read_corpus_table(spark, data_dir, "conversations").collect()
    assert_same_rows(
        queries.conversation_audits(spark, data_dir), reference_report(turns)
    )
