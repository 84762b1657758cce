"""Detect secrets in texts and link credential parts that are inconclusive on their own.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are specific enough
to always be reported. Weak patterns, such as a user name, a short password or a URL, are reported only if an
interval join finds a complementary part nearby, in the same paragraph or section.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roadmart.llm.documents import ROW_KEY, row_key, text_or_empty
from roadmart.llm.shuffles import salted_join
from roadmart.runtime import written

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256

# A blank line or a section header such as `[staging]` starts a new scope.
SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")

PARTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "rule": pa.int32(),
            "end": pa.int32(),
            "scope": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for a credential part. The pattern must behave the same in RE2 and in Python's ASCII mode.

    A match is dropped if its last group (or the full match, if there are no groups) is under `min_length` characters.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = True

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches, as code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.re.groups]) >= self.min_length:
                yield match.span()


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_PATTERN = r"""([^\x00-\x20"',;]+)"""
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        8,
        False,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", weak=False),
    Rule("hex", SECRET, r"[0-9a-f]{32,}", weak=False),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(user(?:_?name)?|login|(?:client|account|app|key)_?id){ASSIGNMENT_PATTERN}{VALUE_PATTERN}",
    ),
    Rule("session", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    Rule(
        "phrase",
        SECRET,
        rf"(?i)(pass(?:word|wd|phrase)?|pwd|secret|token|[_-]key){ASSIGNMENT_PATTERN}{VALUE_PATTERN}",
        4,
    ),
    Rule("opaque", SECRET, r"[A-Za-z+/]{0,39}[0-9][A-Za-z0-9+/]{19,}={0,2}", 40),
    Rule("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\x00-\x20"'<>]+"""),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}([A-Za-z0-9][A-Za-z0-9.:-]+)",
    ),
    Rule("userinfo", SECRET, r"//[^\x00-\x20/:@]+:[^\x00-\x20/@]+@"),
)


def _find_parts(
    text: str, rules: Sequence[Rule], rule_indices: Sequence[int]
) -> list[tuple[int, int, int, int]]:
    """Return a text's credential parts in order, excluding weak parts that overlap a strong part of the same role."""
    matches = sorted(
        (start, rule_index, end)
        for rule_index in rule_indices
        for start, end in rules[rule_index].spans(text)
    )
    strong_masks = {
        role: np.zeros(len(text), bool)
        for role in {rules[rule_index].role for rule_index in rule_indices}
    }
    for start, rule_index, end in matches:
        if not rules[rule_index].weak:
            strong_masks[rules[rule_index].role][start:end] = True
    scope_breaks = [match.end() for match in SCOPE_BREAK_PATTERN.finditer(text)]
    return [
        (start, rule_index, end, bisect_right(scope_breaks, start))
        for start, rule_index, end in matches
        if not (
            rules[rule_index].weak
            and strong_masks[rules[rule_index].role][start:end].any()
        )
    ]


def _scan_parts(text: Column, rules: Sequence[Rule]) -> Column:
    @F.arrow_udf(from_arrow_type(PARTS_ARROW_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with RE2, which rules out most texts in linear time, and extract spans only from the rest.
        has_match = np.column_stack(
            [
                np.asarray(pc.match_substring_regex(texts, rule.pattern))
                for rule in rules
            ]
        )
        parts = [[]] * len(texts)
        for row in np.flatnonzero(has_match.any(axis=1)):
            parts[row] = _find_parts(
                texts[row].as_py(), rules, np.flatnonzero(has_match[row]).tolist()
            )
        return pa.array(parts, PARTS_ARROW_TYPE)

    return scan(F.make_valid_utf8(text))


def _get_rule_attribute(
    rules: Sequence[Rule], attribute: str, rule_index: Column
) -> Column:
    return F.lit([getattr(rule, attribute) for rule in rules])[rule_index]


def _link_weak_parts(
    scanned_df: DataFrame, rules: Sequence[Rule], max_distance: int
) -> DataFrame:
    """Collect each text's weak parts that have a complementary part nearby into the `linked` array.

    The interval join uses bins of `max_distance` characters, so join groups stay small even in a very large scope.
    """
    rule_index = F.col("rule")
    start = F.col("start")
    end = F.col("end")
    parts_df = (
        scanned_df.select(*ROW_KEY, F.inline("parts"))
        .distinct()
        .withColumn("role", _get_rule_attribute(rules, "role", rule_index))
    )

    def explode_bins(low: Column, high: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(low / max_distance), F.floor(high / max_distance))
        )

    weak_df = (
        parts_df.where(_get_rule_attribute(rules, "weak", rule_index))
        .withColumn("bin", explode_bins(start, end))
        .alias("weak")
    )
    partners_df = parts_df.withColumn(
        "bin", explode_bins(start - max_distance, end + max_distance)
    ).alias("partner")
    join_conditions = [
        *(
            F.col(f"weak.{name}") == F.col(f"partner.{name}")
            for name in (*ROW_KEY, "scope", "bin")
        ),
        (F.col("weak.role") == SECRET) != (F.col("partner.role") == SECRET),
        F.col("partner.start") - F.col("weak.end") <= max_distance,
        F.col("weak.start") - F.col("partner.end") <= max_distance,
    ]
    linked_df = weak_df.join(partners_df.hint("merge"), join_conditions, "left_semi")
    return linked_df.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct(start, rule_index, end, "scope")).alias("linked")
    )


def find_credentials(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return `doc_id` and its credential `spans` for each input row, with spans sorted by start and then rule order.

    A span is a full match, with `kind`, `role`, `weak`, `scope`, and `start` and `end` in code points (end
    exclusive). A weak secret requires an identifier or endpoint within `max_distance` characters, and a weak
    identifier or endpoint likewise requires a secret. Null text is treated as empty and has no spans. Parts are
    never linked across rows, even if ids are null or duplicated. Other columns are ignored.
    """
    parts = _scan_parts(text_or_empty(), rules).alias("parts")
    row_id = F.monotonically_increasing_id().alias("number")
    scanned_df = written(docs.select("doc_id", *row_key(), parts, row_id))
    strong_parts = F.filter(
        "parts", lambda part: ~_get_rule_attribute(rules, "weak", part.rule)
    )
    reported_parts = F.sort_array(
        F.coalesce(F.concat(strong_parts, "linked"), strong_parts)
    )

    def to_span(part: Column) -> Column:
        attributes = [
            _get_rule_attribute(rules, name, part.rule).alias(name)
            for name in ("kind", "role", "weak")
        ]
        return F.struct(
            *attributes, *[part[name].alias(name) for name in ("scope", "start", "end")]
        )

    joined_df = salted_join(
        scanned_df,
        _link_weak_parts(scanned_df, rules, max_distance),
        ROW_KEY,
        ["number"],
        "left",
    )
    return joined_df.select(
        "doc_id", F.transform(reported_parts, to_span).alias("spans")
    )
