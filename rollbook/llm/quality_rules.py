"""Rule-based quality filtering with a short-circuit cascade.

Each rule is profiled on a sample to measure its cost and which documents it rejects. Rules are then
ordered by rejections per second, and evaluation stops at the first rule a document fails. The order
affects performance but never whether a document is kept.
"""

import copy
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.batches import add_columns
from rollbook.llm.rows import TEXT_SQL, sample_texts
from rollbook.llm.signals import TextSignals
from rollbook.operators.frames import aggregate_by

Rules = Mapping[str, Callable[[TextSignals], bool]]

# Each predicate returns True if the text fails the rule.
RULES: Rules = {
    "too_few_words": lambda text: text.n_words < 10,
    "repeated_passages": lambda text: 100 * text.n_repeat_words > 20 * text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "many_symbols": lambda text: text.n_symbols > 2 + text.n_words / 10,
    "odd_word_lengths": lambda text: not 2 <= text.per_word(text.word_chars) <= 15,
    "few_letters": lambda text: text.letterless_share > 0.6,
    "shouting": lambda text: text.capital_share > 0.5,
    "exclamations": lambda text: text.per_word(text.data.count(b"!")) > 0.5,
    "stuttering": lambda text: text.stutter_share > 0.3,
    "too_compressible": lambda text: text.compression_ratio > 6,
    "placeholder_text": lambda text: b"lorem ipsum" in text.data.lower(),
}


class CascadeStep(NamedTuple):
    """A cascade rule, its mean time per document and its rejection rate on the input it receives."""

    rule: str
    seconds: float
    rejected_share: float


def apply_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    counts: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add a ``kept`` flag, the first ``failed_rule`` and the requested ``counts`` to each document.

    ``counts`` names integer ``TextSignals`` metrics to report for all documents. Rules are ordered
    by profiling about ``sample_rows`` documents. Because the order depends on measured timings,
    ``failed_rule`` can vary between runs for a document that fails multiple rules.

    Rows are evaluated whole and independently, so null or duplicate ids and duplicate rows pass
    through. Null text is treated as empty, which the default rules reject. Existing columns with
    the output names are overwritten; other columns are preserved. Empty input gives empty output.
    """
    rule_order = [step.rule for step in plan_cascade(docs, rules, counts, sample_rows)]

    def evaluate(text: str) -> dict:
        signals = TextSignals(text)
        metrics = {name: getattr(signals, name) for name in counts}
        failed_rule = next((name for name in rule_order if rules[name](signals)), None)
        return {**metrics, "kept": failed_rule is None, "failed_rule": failed_rule}

    schema = ", ".join(
        [*(f"{name} long" for name in counts), "kept boolean, failed_rule string"]
    )
    return add_columns(
        docs, TEXT_SQL, lambda texts: list(map(evaluate, texts.to_pylist())), schema
    )


def plan_cascade(
    docs: DataFrame,
    rules: Rules = RULES,
    counts: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Return the rules in evaluation order, preserving the input order on ties.

    Rules overlap, so each rejection rate covers only the sampled documents that pass all earlier
    rules. Metrics in ``counts`` are always computed, so they are excluded from rule timings.
    """
    names = list(rules)
    profile_df = add_columns(
        sample_texts(docs, sample_rows),
        "text",
        lambda texts: _profile_rules(texts, rules, counts),
        "failed array<string>, seconds array<double>",
    )
    sums = ", ".join(f"sum(seconds[{i}])" for i in range(len(names)))
    groups = aggregate_by(
        profile_df, ["failed"], texts="count(*)", seconds=f"array({sums})"
    ).collect()
    n_sampled = max(sum(group.texts for group in groups), 1)
    avg_seconds = {
        name: max(sum(group.seconds[i] for group in groups) / n_sampled, 1e-9)
        for i, name in enumerate(names)
    }

    steps = []
    while names:
        n_remaining = max(sum(group.texts for group in groups), 1)
        reject_rates = {
            name: sum(group.texts for group in groups if name in group.failed)
            / n_remaining
            for name in names
        }
        best = max(
            names,
            key=lambda name: (
                reject_rates[name] / avg_seconds[name],
                -avg_seconds[name],
            ),
        )
        steps.append(CascadeStep(best, avg_seconds[best], reject_rates[best]))
        names.remove(best)
        groups = [group for group in groups if best not in group.failed]
    return steps


def _profile_rules(texts: pa.Array, rules: Rules, counts: Sequence[str]) -> list[dict]:
    profiles = []
    for text in texts.to_pylist():
        base_signals = TextSignals(text)
        for name in counts:
            getattr(base_signals, name)
        failed_rules, seconds = [], []
        for name, predicate in rules.items():
            signals = copy.copy(base_signals)
            start_time = time.thread_time()
            if predicate(signals):
                failed_rules.append(name)
            seconds.append(time.thread_time() - start_time)
        profiles.append({"failed": failed_rules, "seconds": seconds})
    return profiles
