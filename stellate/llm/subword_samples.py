"""Distinct random segmentations of whole texts into SentencePiece pieces.

A model sees more ways to spell a word if texts are segmented at random.  All
segmentations of a text form a lattice; each has a probability, the product of its
pieces' weights.  Several distinct ones are drawn without replacement with the Gumbel
top-k trick: give every segmentation its log-probability plus Gumbel noise and take the
k largest.  An A-star search finds them without listing the lattice: the noise of a whole
set of segmentations is drawn first, and only the set with the largest is opened.

Pieces never reach over the border of a word, so a text's lattice is the lattices of its
words in a row, and those of common words are kept.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: White space with the letters and digits, or the symbols, behind it.
UNIT = re.compile(f"{SPACE}*(?:[^\\W_]+|(?:[^\\w{SPACE}]|_)+)|{SPACE}+")
#: Longer runs are cut; no piece reaches over a cut.
UNIT_LENGTH = 64
#: Lattice edges kept for words met before.
KEPT_EDGES = 1_500_000
#: Keeps products of piece weights near 1; it cancels out of all probabilities.
LETTER_SCALE = 20.0
SAMPLES = 2
#: Letters of the texts that are worked on together.
GROUP_LETTERS = 150_000
#: Natural logarithm, sign changed, of chances that never decide a draw.
LEAST_LOG = 800.0


class Lattices(dict):
    """Lattice node by the letters that are left to spell; words share the nodes of equal endings.

    Nodes are numbered and their edges lie in flat arrays.  ``upto`` holds, for each edge,
    node + (the probability of this and all earlier edges of the node), so it ascends over
    all nodes.
    """

    def __init__(self, path: str, smoothing: float) -> None:
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = [model.id_to_piece(i) for i in plain]
        # A tree of all beginnings of pieces; those that are no piece have the id -1.
        # The file ranks pieces by merge order; frequencies fall about as 1 / rank.
        pieces = {name[:end]: (-1, 0.0) for name in names for end in range(len(name))}
        pieces |= {
            name: (i, (rank + 3.0) ** -smoothing * LETTER_SCALE ** len(name))
            for rank, (i, name) in enumerate(zip(plain, names, strict=True))
        }
        self.ids = np.array([i for i, _ in pieces.values()], np.int32)
        self.piece_weights = np.array([weight for _, weight in pieces.values()])
        number = {beginning: at for at, beginning in enumerate(pieces)}
        letters = sorted({name[-1] for name in number if name})
        self.letter_numbers = np.zeros(0x110000, np.int32)
        self.letter_numbers[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 1
        self.root = number[""]
        steps = sorted((number[x[:-1]] * self.width + int(self.letter_numbers[ord(x[-1])]), at) for x, at in number.items() if x)
        self.steps, self.reached = np.array(steps, np.int64).T.copy()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_weight = (size + 3.0) ** -smoothing * LETTER_SCALE
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Drop all words."""
        self.clear()
        self[""] = -1
        # For each node: the weight of all ways to finish, its letter, the node behind the letter, its first edge.
        self.weights, self.letter, self.tail, self.first = array("d"), array("i"), array("i"), array("i")
        self.upto, self.next, self.piece = array("d"), array("i"), array("i")

    def edges(self, node: int) -> range:
        """The edges of a node."""
        return range(self.first[node], self.first[node + 1] if node + 1 < len(self.first) else len(self.upto))

    def chance(self, edge: int) -> float:
        """The probability of an edge at its node."""
        return self.upto[edge] - (self.upto[edge - 1] if edge else 0.0)

    def learn(self, words: Iterable[str]) -> None:
        """Build the nodes of all unknown endings of some words."""
        base = number = len(self.weights)
        letters, tails, lengths = [], [], []
        for word in words:
            if word in self:
                continue
            at = len(word) - 1
            while word[at:] in self:
                at -= 1
            node = self[word[at + 1 :]]
            for begin in range(at, -1, -1):
                self[word[begin:]] = number
                letters.append(word[begin])
                tails.append(node)
                lengths.append(len(word) - begin)
                node = number
                number += 1
        if letters:
            self._add_edges(base, letters, np.array(tails, np.int32), np.array(lengths))

    def _add_edges(self, base: int, letters: list[str], tails: np.ndarray, lengths: np.ndarray) -> None:
        """Find the pieces that each new node may go on with, for all nodes at once."""
        count = len(letters)
        codes = np.frombuffer("".join(letters).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.letter.frombytes(self.letter_numbers[codes].tobytes())
        self.tail.frombytes(tails.tobytes())
        letter, tail = np.frombuffer(self.letter, np.int32), np.frombuffer(self.tail, np.int32)
        owner, at, state = np.arange(count), np.arange(base, base + count), np.full(count, self.root)
        found = []  # owner, piece, node behind it, node whose weight counts, weight of the piece
        spelled = np.ones(count, bool)
        while len(owner):
            step = state * self.width + letter[at]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = self.steps[place] == step
            owner, state, at = owner[hit], self.reached[place[hit]], tail[at[hit]]
            whole = self.ids[state] >= 0
            found.append((owner[whole], self.ids[state[whole]], at[whole], at[whole], self.piece_weights[state[whole]]))
            if len(found) == 1:
                spelled[owner[whole]] = False
            going = at >= 0
            owner, state, at = owner[going], state[going], at[going]
        # Letters without a piece are spelled in bytes; each byte but the first has a node of its own.
        single, behind, byte_edges = base + count, [], []
        for node in np.flatnonzero(spelled).tolist():
            first, *later = (self.bytes[b] for b in letters[node].encode("utf-8", "replace"))
            following = int(tails[node])
            for byte in reversed(later):
                behind.append((following, byte))
                following = single
                single += 1
            byte_edges.append((node, first, following, int(tails[node])))
        if byte_edges:
            found.append((*np.array(byte_edges).T, np.full(len(byte_edges), self.byte_weight)))
        owner, piece, following, source, weight = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, piece, following, source, weight = (x[order] for x in (owner, piece, following, source, weight))

        # Shorter endings first: the weight of a node needs those of the nodes behind it.
        self.weights.frombytes(np.ones(single - base).tobytes())
        weights = np.frombuffer(self.weights)
        sizes = lengths[owner]
        by_size = np.argsort(sizes, kind="stable")
        for edges in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
            weight[edges] *= np.where(source[edges] >= 0, weights[source[edges]], 1.0)
            starts = np.flatnonzero(np.diff(owner[edges], prepend=-1))
            weights[base + owner[edges[starts]]] = np.add.reduceat(weight[edges], starts)
        share = np.cumsum(weight / weights[base + owner])
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        upto = base + owner + share - np.concatenate([[0.0], share[starts[1:] - 1]])[owner]
        upto[np.append(starts[1:], len(owner)) - 1] = base + np.arange(count) + 1.0
        edges = len(self.upto)
        singles = np.arange(len(behind))
        self.first.frombytes(np.concatenate([edges + starts, edges + len(owner) + singles]).astype(np.int32).tobytes())
        self.upto.frombytes(np.concatenate([upto, base + count + singles + 1.0]).tobytes())
        rest = np.array(behind, np.int32).reshape(-1, 2)
        self.next.frombytes(np.concatenate([following, rest[:, 0]]).astype(np.int32).tobytes())
        self.piece.frombytes(np.concatenate([piece, rest[:, 1]]).astype(np.int32).tobytes())
        missing = np.zeros(len(behind), np.int32).tobytes()  # nodes of bytes are never looked up by letter
        del letter, tail
        self.letter.frombytes(missing)
        self.tail.frombytes(missing)


@lru_cache(maxsize=4)
def lattices(path: str, smoothing: float) -> Lattices:
    """The lattices of a model file, kept for the life of a Python worker."""
    return Lattices(path, smoothing)


@dataclass
class Path:
    """Edges in a row with the word of each, their chances, and the logarithms of these."""

    edges: np.ndarray
    words: np.ndarray
    chances: np.ndarray
    logs: np.ndarray

    def __getitem__(self, part: slice) -> Path:
        return Path(self.edges[part], self.words[part], self.chances[part], self.logs[part])


def joined(*paths: Path) -> Path:
    """Paths one after the other."""
    return Path(*(np.concatenate([getattr(p, x) for p in paths]) for x in ("edges", "words", "chances", "logs")))


NOWHERE = Path(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))


@dataclass
class Sample:
    """One segmentation, and the noise of the sets beside it.

    Set j holds the segmentations that first leave this one at edge j.
    """

    path: Path
    log_chance: float
    value: float
    beside: np.ndarray
    first: int = 0  # sets of earlier edges belong to the samples that this one left
    refused: dict[int, set[int]] = field(default_factory=dict)


def units(text: str) -> list[str]:
    """The words of a text as SentencePiece spells them, with a space before the first."""
    found = UNIT.findall(SPACE + text.replace(" ", SPACE))
    if max(map(len, found)) <= UNIT_LENGTH:
        return found
    return [unit[at : at + UNIT_LENGTH] for unit in found for at in range(0, len(unit), UNIT_LENGTH)]


def walk(asked: list[tuple[np.random.Generator, np.ndarray]], known: Lattices) -> list[Path]:
    """Random edges from each node to the end of its word, for the nodes of many texts at once.

    Each text has its own random numbers, so its path does not depend on the others.
    """
    upto, following, first = np.frombuffer(known.upto), np.frombuffer(known.next, np.int32), np.frombuffer(known.first, np.int32)
    nodes = np.concatenate([starts for _, starts in asked])
    borders = np.cumsum([0, *(len(starts) for _, starts in asked)])
    words, steps, lengths = np.arange(len(nodes)), [], np.zeros(len(nodes), np.int64)
    while len(nodes):
        aims = np.empty(len(nodes), np.float32)
        places = np.searchsorted(words, borders)
        for text in np.flatnonzero(np.diff(places)).tolist():
            asked[text][0].random(dtype=np.float32, out=aims[places[text] : places[text + 1]])
        aims = nodes + aims.astype(np.float64)
        edges = first[nodes].astype(np.int64)
        short = np.flatnonzero(upto[edges] <= aims)
        while len(short):
            edges[short] += 1
            short = short[upto[edges[short]] <= aims[short]]
        steps.append((words, edges))
        lengths[words] += 1
        nodes = following[edges]
        going = nodes >= 0
        words, nodes = words[going], nodes[going]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    path = np.zeros(int(ends[-1]), np.int64)
    for number, (at, edges) in enumerate(steps):
        path[ends[at] + number] = edges
    chances = upto[path] - np.where(path > 0, upto[path - 1], 0.0)
    numbers = np.repeat(np.arange(len(lengths)) - np.repeat(borders[:-1], np.diff(borders)), lengths)
    every = Path(path, numbers, chances, np.log(chances))
    cuts = ends[borders].tolist()
    return [every[begin:end] for begin, end in zip(cuts, cuts[1:], strict=False)]


def draw(starts: np.ndarray, count: int, known: Lattices, seed: int) -> Generator[tuple, Path, tuple[list[Sample], float]]:
    """The ``count`` segmentations with the largest perturbed log-probabilities, and the next value.

    Yields what it needs a `walk` for and is sent the path.  There are fewer samples only
    if the text has fewer segmentations.
    """
    random = np.random.default_rng(seed)

    def completed(path: Path, value: float, first: int, refused: set[int]) -> Sample:
        """Draw the noise of every set beside a segmentation, below the value of their union."""
        before = np.cumsum(path.logs) - path.logs
        # Farther on, sets are less likely than the smallest number that the noise can make up for.
        last = max(first + 1, int(np.searchsorted(-before, LEAST_LOG)))
        left = 1 - path.chances[first:last]
        for edge in refused:
            left[0] -= known.chance(edge)
        left[left < 1e-6] = 0  # no other edge, but for rounding
        mass = before[first:last] + np.log(left)
        noise = -np.log(random.random(len(mass)) + 1e-300)
        beside = mass - np.log(np.exp(np.minimum(mass - value, 700)) + noise)
        return Sample(path, float(path.logs.sum()), value, beside, first, {first: set(refused)})

    top = -math.log(-math.log(random.random() + 1e-300))  # the largest of all: their chances sum to 1
    found = [completed((yield random, starts), top, 0, set())]
    while True:
        origin = max(found, key=lambda s: s.beside.max(initial=-math.inf))
        value = float(origin.beside.max(initial=-math.inf))
        if len(found) == count or value == -math.inf:
            return found, value
        offset = int(origin.beside.argmax())
        origin.beside[offset] = -math.inf
        at = origin.first + offset
        left = int(origin.path.edges[at])
        refused = origin.refused.get(at, set()) | {left}
        node = math.ceil(known.upto[left]) - 1
        choices = [edge for edge in known.edges(node) if edge not in refused]
        chances = [known.chance(edge) for edge in choices]
        sums = np.cumsum(chances)
        edge = choices[int(np.searchsorted(sums / sums[-1], random.random(), side="right"))]
        word = int(origin.path.words[at])
        chance = known.chance(edge)
        one = Path(np.array([edge]), np.array([word]), np.array([chance]), np.log([chance]))
        inside = (yield random, np.array([known.next[edge]])) if known.next[edge] >= 0 else NOWHERE
        inside = Path(inside.edges, inside.words + word, inside.chances, inside.logs)
        after = (yield random, starts[word + 1 :]) if word + 1 < len(starts) else NOWHERE
        after = Path(after.edges, after.words + word + 1, after.chances, after.logs)
        found.append(completed(joined(origin.path[:at], one, inside, after), value, at, refused))


def draw_all(texts: list[str], seeds: list[int], count: int, known: Lattices) -> list[tuple[list[Sample], float]]:
    """`draw` for several texts, whose words are looked up and walked through together."""
    if len(known.upto) > KEPT_EDGES:
        known.forget()
    words = [units(text) for text in texts]
    known.learn(word for found in words for word in found)
    draws = [draw(np.array([known[word] for word in found], np.int64), count, known, seed)
             for found, seed in zip(words, seeds, strict=True)]
    results: list = [None] * len(texts)
    with np.errstate(divide="ignore"):
        asked = {number: next(one) for number, one in enumerate(draws)}
        while asked:
            paths, waiting = walk(list(asked.values()), known), list(asked)
            asked = {}
            for number, path in zip(waiting, paths, strict=True):
                try:
                    asked[number] = draws[number].send(path)
                except StopIteration as end:
                    results[number] = end.value
    return results


def log_inclusion(above: float) -> float:
    """log P(perturbed value > threshold) for a log-probability ``above`` the threshold."""
    if above < -30:  # 1 - exp(-x) is x
        return above
    return math.log(-math.expm1(-math.exp(min(700.0, above))))


def groups(texts: pa.Array) -> Iterator[list[tuple[int, str | None]]]:
    """All texts with their places, in groups of about ``GROUP_LETTERS``."""
    group, letters = [], 0
    for at, text in enumerate(texts):
        group.append((at, text.as_py()))
        letters += len(group[-1][1] or "")
        if letters >= GROUP_LETTERS:
            yield group
            group, letters = [], 0
    if group:
        yield group


def segmentations(docs: DataFrame, path: str, count: int = SAMPLES, smoothing: float = 0.3,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``count`` distinct random segmentations of each whole text, drawn by its key.

    Returns key, sample (from 1), ids (SentencePiece ids that decode to the text),
    log_probability, and log_inclusion: the logarithm of the chance that a segmentation
    this probable is among those drawn, by which estimates over samples are weighted.  A null or empty text has one
    segmentation, without ids.  A text with fewer than ``count`` gets them all.  Rows with
    equal keys and texts get equal samples.  ``smoothing`` below 1 evens out the chances.
    """
    kind = pa.struct([("sample", pa.int32()), ("ids", pa.list_(pa.int32())), ("log_probability", pa.float64()), ("log_inclusion", pa.float64())])

    def sampled(keys: pa.Array, texts: pa.Array) -> pa.Array:
        known = lattices(path, smoothing)
        rows, numbers, ids, logs, chances = [0], [], [], [], []
        for group in groups(texts):
            found = iter(draw_all([text for _, text in group if text],
                                  [xxhash.xxh64_intdigest(str(keys[at].as_py())) for at, text in group if text], count, known))
            piece = np.frombuffer(known.piece, np.int32)
            for _, text in group:
                samples, below = next(found) if text else ([Sample(NOWHERE, 0.0, 0.0, np.zeros(0))], -math.inf)
                for number, sample in enumerate(samples, 1):
                    numbers.append(number)
                    ids.append(piece[sample.path.edges])
                    logs.append(sample.log_chance)
                    chances.append(log_inclusion(sample.log_chance - below))
                rows.append(len(numbers))
            del piece
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
        columns = [pa.array(numbers, pa.int32()), lists, pa.array(logs, pa.float64()), pa.array(chances, pa.float64())]
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))

    returned = "array<struct<sample:int,ids:array<int>,log_probability:double,log_inclusion:double>>"
    drawn = F.arrow_udf(sampled, returned)(F.col(key), F.col(text))
    return docs.select(key, F.explode(drawn).alias("__drawn")).select(key, "__drawn.*")


def decoded(samples: DataFrame, path: str) -> DataFrame:
    """Add the ``text`` that each row's ids stand for."""

    def texts(ids: pa.Array) -> pa.Array:
        model = lattices(path, 1.0).model
        return pa.array([model.decode(x.as_py()) if len(x) else "" for x in ids], pa.string())

    return samples.withColumn("text", F.arrow_udf(texts, "string")("ids"))
