"""Licence notices in texts, by matching statistics against a generalised suffix automaton of their words.

The automaton accepts every run of words of every known notice. Reading a text
word by word, it tells at each place the longest run ending there that some notice
has too. Runs that can't be made longer and are long enough are chained in the order
of their notice, over small gaps in text and notice, so changed names or left-out
words don't break a notice apart. A chain that covers enough of its notice is a find,
unless it steps over a word that tells licences apart or others explain its words better.
Phrases and names of licences are read off the same walk.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.licence_texts import NAMES, NOTICES, PHRASES, TELLING
from marquee.llm.words import NOT_ALPHANUMERIC, batches, translation

BATCH_BYTES = 8 << 20
_TABLE = translation(NOT_ALPHANUMERIC)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


@dataclass
class State:
    """Runs of words with the same ends in the notices; ``longest`` of them, the others are its endings."""

    longest: int = 0
    link: int = -1
    arcs: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # for each notice, one place where the runs end
    phrases: tuple[tuple[int, str], ...] = ()  # number of words and label of each phrase that ends a run
    names: tuple[tuple[int, str], ...] = ()  # the same of names


@dataclass
class Chain:
    """Runs of one notice in a text: the places of their words, where the last one ends in the notice, and whether it's another licence."""

    runs: list[tuple[int, int]]
    notice_end: int
    refuted: bool = False


class SuffixAutomaton:
    def __init__(
        self,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        phrases: Mapping[str, str] = PHRASES,
        names: Mapping[str, str] = NAMES,
    ):
        self.states = [State()]
        texts = [(label, words_of(text.encode())) for label, own in notices.items() for text in own]
        self.labels = [label for label, _ in texts]
        self.words = [words for _, words in texts]
        self.telling = {word.encode() for word in TELLING}
        short = {
            kind: [(label, words_of(phrase.encode())) for phrase, label in own.items()]
            for kind, own in (("phrases", phrases), ("names", names))
        }
        for _, words in texts + short["phrases"] + short["names"]:
            last = 0
            for word in words:
                last = self._add(last, word)
        for notice, (_, words) in enumerate(texts):
            at = 0
            for end, word in enumerate(words, 1):
                at = up = self.states[at].arcs[word]
                while up > 0 and notice not in self.states[up].ends:
                    self.states[up].ends[notice] = end
                    up = self.states[up].link
        for kind, own in short.items():
            marked: dict[int, list[tuple[int, str]]] = {}
            for label, words in own:
                at = 0
                for word in words:
                    at = self.states[at].arcs[word]
                marked.setdefault(at, []).append((len(words), label))
            for at, state in enumerate(self.states):
                while at > 0:
                    setattr(state, kind, getattr(state, kind) + tuple(marked.get(at, ())))
                    at = self.states[at].link

    def _add(self, last: int, word: bytes) -> int:
        """The state of the run read so far and ``word``; made if new."""
        states = self.states
        known = states[last].arcs.get(word)
        if known is not None and states[known].longest == states[last].longest + 1:
            return known
        new = None
        if known is None:
            new = len(states)
            states.append(State(states[last].longest + 1))
            while last >= 0 and word not in states[last].arcs:
                states[last].arcs[word] = new
                last = states[last].link
            if last < 0:
                states[new].link = 0
                return new
            known = states[last].arcs[word]
            if states[known].longest == states[last].longest + 1:
                states[new].link = known
                return new
        # Only some runs of the known state end here, so they get a state of their own.
        own = len(states)
        states.append(State(states[last].longest + 1, states[known].link, dict(states[known].arcs)))
        states[known].link = own
        if new is not None:
            states[new].link = own
        while last >= 0 and states[last].arcs.get(word) == known:
            states[last].arcs[word] = own
            last = states[last].link
        return own if new is None else new

    def read(
        self, words: list[bytes], least: int, names: list[tuple[str, int, int]] | None = None
    ) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Places of phrases (start, label), and runs of ``least`` words or more that can't go on: end, length, state.

        Names are added to ``names``: label, start and end.
        """
        states, first = self.states, self.states[0].arcs
        places, found = [], []
        at = length = 0
        for i, word in enumerate(words):
            if not at:
                at = first.get(word, 0)
                if not at:
                    continue
                length = 1
            else:
                state = states[at]
                to = state.arcs.get(word)
                if to is None:
                    if length >= least:
                        found.append((i, length, at))
                    while to is None and at:
                        at = state.link
                        state = states[at]
                        length = state.longest
                        to = state.arcs.get(word)
                    if to is None:
                        continue
                at = to
                length += 1
            for size, label in states[at].phrases:
                if size <= length:
                    places.append((i + 1 - size, label))
            if names is not None:
                for size, label in states[at].names:
                    if size <= length:
                        names.append((label, i + 1 - size, i + 1))
        if at and length >= least:
            found.append((len(words), length, at))
        return places, found

    def _differ(self, text: list[bytes], notice: list[bytes]) -> bool:
        """Whether only one of two passages has a word that tells licences apart."""
        return self.telling.intersection(text) != self.telling.intersection(notice)

    def notices(
        self, words: list[bytes], found: list[tuple[int, int, int]], names: list[tuple[str, int, int]], gap: int, share: float
    ) -> list[tuple[str, int, int, float]]:
        """Names, and chains of runs that cover at least ``share`` of a notice: label, start, end and the share covered.

        Where several cover the same words of the text, the one that covers most stays.
        """
        open_chains: dict[int, list[Chain]] = {}  # by notice
        for end, length, at in found:
            for notice, notice_end in self.states[at].ends.items():
                chains = open_chains.setdefault(notice, [])
                if chains:
                    chain = chains[-1]
                    last = chain.runs[-1][1]
                    more = min(length, end - last, notice_end - chain.notice_end)  # new words in text and notice
                    if more > 0 and end - length - last <= gap and notice_end - length - chain.notice_end <= gap:
                        skipped = self.words[notice][chain.notice_end : notice_end - more]
                        chain.refuted |= self._differ(words[last : end - more], skipped)
                        chain.runs.append((end - more, end))
                        chain.notice_end = notice_end
                        continue
                chains.append(Chain([(end - length, end)], notice_end))
        finds = [(end - start, 1.0, label, [(start, end)], end - start) for label, start, end in names]
        for notice, chains in open_chains.items():
            own = self.words[notice]
            for chain in chains:
                last, covered = chain.runs[-1][1], sum(end - start for start, end in chain.runs)
                rest = own[chain.notice_end : chain.notice_end + 1]
                if covered >= share * len(own) and not chain.refuted and not (rest and self._differ(words[last : last + 1], rest)):
                    finds.append((covered, covered / len(own), self.labels[notice], chain.runs, len(own)))
        taken: set[int] = set()
        kept = []
        for _, part, label, runs, size in sorted(finds, key=lambda find: (-find[0], -find[1], find[2])):
            places = {i for start, end in runs for i in range(start, end)}
            if len(places - taken) >= share * size:
                taken |= places
                kept.append((label, runs[0][0], runs[-1][1], part))
        return sorted(kept)


def licence_notices(
    docs: DataFrame,
    automaton: SuffixAutomaton | None = None,
    *,
    id: str = "doc_id",
    text: str = "text",
    least: int = 4,
    gap: int = 12,
    share: float = 0.6,
) -> DataFrame:
    """For each row of ``docs``: its id, ``n_words``, ``places`` and ``notices``.

    ``places`` lists where phrases that name a licence stand: ``start``, in words from 0, and ``label``.
    ``notices`` lists found notices and names: ``label``, ``start``, ``end`` (exclusive) and ``covered``, the
    share of the notice found there, at least ``share``; of those that cover the same words, the longest. Runs of fewer than ``least`` words don't count, and gaps of
    more than ``gap`` words end a notice. Words are runs of letters and digits, without regard to ASCII case;
    a null text has none. Other columns of ``docs`` are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(automaton or SuffixAutomaton())

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = known.value
        place = pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()}))
        notice = pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "covered": pa.float64()})
        for part in batches(parts, BATCH_BYTES):
            sizes, places, notices = [], [], []
            for value in part.column("text").fill_null("").cast(pa.binary()).to_pylist():
                words = words_of(value)
                names: list[tuple[str, int, int]] = []
                phrases, runs = reader.read(words, least, names)
                sizes.append(len(words))
                places.append([{"start": start, "label": label} for start, label in phrases])
                notices.append(
                    [
                        {"label": label, "start": start, "end": end, "covered": covered}
                        for label, start, end, covered in (reader.notices(words, runs, names, gap, share) if runs or names else ())
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(places, place), pa.array(notices, pa.list_(notice))],
                ["id", "n_words", "places", "notices"],
            )

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    schema = (
        "id long, n_words long, places array<struct<start: long, label: string>>, "
        "notices array<struct<label: string, start: long, `end`: long, covered: double>>"
    )
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id)
