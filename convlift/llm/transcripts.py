"""Parse raw chat transcripts into canonical messages using a line-level hidden Markov model (HMM).

Each line either starts or continues a turn for one role. The observations are the line's candidate speaker marker,
how that speaker relates to earlier speakers, and the line's shape features. Viterbi decoding finds the most likely
states, so unknown speakers are assigned roles from turn order and a "Note:" inside a turn is treated as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    desc,
    expr,
    lit,
    regexp_replace,
    transform,
)

from convlift.llm.frames import (
    with_columns_computed_once,
    restore_input_columns,
    alias_input_columns,
)
from convlift.sources.store import stored

ROLES = ("system", "user", "assistant")
# State 2r starts a turn for role r, and state 2r + 1 continues it. An extra initial state precedes the first line.
NUM_STATES = 2 * len(ROLES)
MESSAGES_TYPE = "array<struct<role: string, content: string>>"

SPEAKER_PATTERN = r"(\w[\w.'-]{0,19}(?: \w[\w.'-]{0,19})?)"
TIMESTAMP_PATTERN = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
# Supported formats for a speaker marker at the start of a line.
MARKER_STYLES = {
    "heading": re.compile(rf"#{{1,4}} {SPEAKER_PATTERN}(?:: |:?$)"),
    "bold": re.compile(rf"\*\*{SPEAKER_PATTERN}(?::\*\*|\*\*:)(?: |$)"),
    "bracket": re.compile(rf"{TIMESTAMP_PATTERN}\[{SPEAKER_PATTERN}\]:?(?: |$)"),
    "angle": re.compile(rf"{TIMESTAMP_PATTERN}<\|?{SPEAKER_PATTERN}\|?>:? ?"),
    "colon": re.compile(rf"{TIMESTAMP_PATTERN}{SPEAKER_PATTERN}:(?: |$)"),
}

# Smoothing is the weight given to the distribution pooled over all states. Line shape varies between sources far
# more than marker usage, so shape features are smoothed heavily to influence decoding without dominating it.
SHAPE_FEATURES = ("after", "ending", "length")
SHAPE_SMOOTHING, MARKER_SMOOTHING = 0.7, 0.01


class Line(NamedTuple):
    """A transcript line with the ``style``, ``speaker`` and ``rest`` obtained by parsing its prefix as a marker."""

    text: str
    style: str | None
    speaker: str | None
    rest: str


@dataclass(frozen=True, eq=False)
class TranscriptModel:
    """An HMM defined by its transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: Mapping[tuple[str, str], np.ndarray]

    def messages(self, transcript: str | None) -> list[dict[str, str]]:
        """Split a transcript into messages, removing only speaker markers and the whitespace around each turn."""
        lines, turns = _parse_lines(transcript), []
        for line, state in zip(lines, self._likeliest_states(lines)):
            if state % 2 == 0:
                turns.append((ROLES[state // 2], [line.rest]))
            else:
                turns[-1][1].append(line.text)
        return [
            {"role": role, "content": "\n".join(content).strip()}
            for role, content in turns
        ]

    def _likeliest_states(self, lines: list[Line]) -> list[int]:
        scores = self.transitions[NUM_STATES]
        backpointers = np.zeros((len(lines), NUM_STATES), np.int8)
        for line_no, observations in enumerate(_extract_observations(lines)):
            if line_no:
                path_scores = scores[:, None] + self.transitions[:NUM_STATES]
                backpointers[line_no], scores = path_scores.argmax(
                    axis=0
                ), path_scores.max(axis=0)
                if lines[line_no].style is None:
                    scores[::2] = -np.inf
            scores = sum(
                (
                    self.emissions[key]
                    for key in observations.items()
                    if key in self.emissions
                ),
                scores,
            )
        states = [int(scores.argmax())]
        for predecessors in backpointers[:0:-1]:
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def fit_transcript_model(
    labelled_df: DataFrame, *, max_observations: int = 5_000
) -> TranscriptModel:
    """Fit the HMM by counting states and observations over the ``transcript`` and ``turn_starts`` columns.

    ``turn_starts`` is an array with the zero-based ``line`` and the ``role`` of each turn. Rows with a role outside
    `ROLES`, or with text before their first turn, are ignored. The model keeps the ``max_observations`` most frequent
    observations; rarer speaker names are treated as unseen. With no training rows, every marker starts a turn.
    """
    input_df = labelled_df.select(col("transcript").cast("binary"), "turn_starts")
    counts_df = input_df.mapInArrow(
        _count_observations, "kind string, value string, state bigint, count bigint"
    )
    by_state = array(
        *(expr(f"sum(if(state = {state}, count, 0))") for state in range(NUM_STATES))
    )
    totals_df = stored(
        counts_df.groupBy("kind", "value").agg(
            by_state.alias("counts"), F.sum("count").alias("total")
        )
    )

    transition_counts = np.zeros((NUM_STATES + 1, NUM_STATES))
    transition_counts[:, ::2] = 1.0
    transition_counts[range(NUM_STATES), [state | 1 for state in range(NUM_STATES)]] = (
        0.5
    )
    for row in totals_df.filter("kind = 'previous'").collect():
        transition_counts[int(row.value)] += row.counts

    top_rows = (
        totals_df.filter("kind != 'previous'")
        .orderBy(desc("total"), "kind", "value")
        .take(max_observations)
    )
    counts_by_kind, emissions = Counter(), {}
    for row in top_rows:
        counts_by_kind[row.kind] += np.array(row.counts)
    for kind, value, counts, total in top_rows:
        state_probs = counts / np.maximum(counts_by_kind[kind], 1)
        pooled_prob = total / counts_by_kind[kind].sum()
        smoothing = SHAPE_SMOOTHING if kind in SHAPE_FEATURES else MARKER_SMOOTHING
        emissions[kind, value] = np.log(
            (1 - smoothing) * state_probs + smoothing * pooled_prob
        )
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
            emissions,
        )


def parse_transcripts(
    df: DataFrame, model: TranscriptModel, *, text_column: str = "transcript"
) -> DataFrame:
    """Add the parsed ``messages`` and rendered ``chat`` columns without a shuffle.

    A null or blank transcript yields no messages and an empty chat. Text before the first marker becomes its own turn.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct([("role", pa.string()), ("content", pa.string())])
        )
        return pa.array(
            [model.messages(_decode_text(text)) for text in texts], arrow_type
        )

    aliased_df = alias_input_columns(
        df,
        parsed=arrow_udf(parse_batch, MESSAGES_TYPE)(col(text_column).cast("binary")),
    )
    parsed_df = with_columns_computed_once(aliased_df, messages=col("parsed"))
    return restore_input_columns(
        parsed_df, df, "messages", chat=render_chat(col("messages"))
    )


def render_chat(messages: Column) -> Column:
    """Render messages as ChatML, escaping control tokens in the content to prevent turn injection."""

    def render_message(message: Column) -> Column:
        content = regexp_replace(
            message["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        return concat(
            lit("<|im_start|>"),
            message["role"],
            lit("\n"),
            content,
            lit("<|im_end|>\n"),
        )

    return array_join(transform(messages, render_message), "")


def _decode_text(text: pa.Scalar) -> str:
    return (text.as_py() or b"").decode(errors="replace")


def _parse_lines(transcript: str | None) -> list[Line]:
    """Split a transcript into lines and detect candidate speaker markers, skipping leading blank lines."""
    lines = []
    for text in (transcript or "").replace("\r\n", "\n").split("\n"):
        if lines or text.strip():
            matches = (
                (style, pattern.match(text)) for style, pattern in MARKER_STYLES.items()
            )
            candidates = (
                Line(text, style, match[1].lower(), text[match.end() :])
                for style, match in matches
                if match
            )
            lines.append(next(candidates, Line(text, None, None, text)))
    return lines


def _extract_observations(lines: list[Line]) -> Iterator[dict[str, str]]:
    """Yield the observations for each line, keyed by kind."""
    primary_style = next((line.style for line in lines if line.style), None)
    speaker_counts = Counter(
        line.speaker for line in lines if line.style == primary_style
    )
    recent_speakers = []
    in_code = False
    previous_text = ""
    for line in lines:
        observations = {
            "marker": (
                "none"
                if line.style is None
                else "usual" if line.style == primary_style and not in_code else "odd"
            ),
            "after": "text" if previous_text.strip() else "blank",
            "ending": line.text[-1] if line.text.endswith(("?", ".", ":")) else "other",
            "length": str(min(len(line.rest).bit_length() // 2, 5)),
        }
        if line.style:
            observations["speaker"] = line.speaker
        if observations["marker"] == "usual":
            is_recent = line.speaker in recent_speakers
            observations["spoke"] = (
                f"{recent_speakers.index(line.speaker) + 1} ago"
                if is_recent
                else "not lately"
            )
            observations["named"] = (
                "again" if speaker_counts[line.speaker] > 1 else "once"
            )
            recent_speakers = [line.speaker, *recent_speakers[:2]]
        yield observations
        in_code = in_code != (line.text.count("```") % 2 == 1)
        previous_text = line.text


def _count_observations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count observations by state for each batch. The previous state is counted as an observation."""
    for batch in batches:
        counts = Counter()
        for text, turn_starts in zip(*batch.columns):
            role_by_line = {
                start["line"]: start["role"]
                for start in turn_starts.as_py() or []
                if start
            }
            lines = _parse_lines(transcript := _decode_text(text))
            first_line_no, state = transcript.count("\n") + 1 - len(lines), NUM_STATES
            if first_line_no not in role_by_line or not set(
                role_by_line.values()
            ) <= set(ROLES):
                continue
            for line_no, observations in enumerate(
                _extract_observations(lines), start=first_line_no
            ):
                observations["previous"] = str(state)
                state = (
                    2 * ROLES.index(role_by_line[line_no])
                    if line_no in role_by_line
                    else state | 1
                )
                counts.update(
                    (kind, value, state) for kind, value in observations.items()
                )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, ["kind", "value", "state", "count"])
