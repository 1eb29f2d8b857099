"""Quality rules by labelling lines: a linear-chain conditional random field marks
each line of a text as content or boilerplate, and the share of content decides.

``fit_line_model`` learns the model from documents with quality labels;
``quality_rules`` applies it, with a few exact counts, to a text column.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Training texts are cut into chains of at most this many lines.
CHAIN_LINES = 64

_UPPER, _LETTER, _SYMBOL, _DIGIT = 1, 2, 4, 8
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[65:91] = _UPPER | _LETTER
_CLASSES[97:123] = _LETTER
_CLASSES[128:] = _LETTER
_CLASSES[48:58] = _DIGIT
_CLASSES[list(SYMBOLS + b"!")] = _SYMBOL
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False

FEATURES = ("bias", "upper-case share", "symbols per word", "digit share", "repeated-word share",
            "copy of an earlier line", "under three words")


@dataclass
class TextLines:
    """Exact counts of a text, and the features and sizes of its lines that hold a word."""
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    features: np.ndarray
    sizes: np.ndarray


def _repeated(words: list[bytes]) -> np.ndarray:
    """Marks words in three-word windows that occur twice or more in the list."""
    covered = np.zeros(len(words), bool)
    if len(words) < 4:
        return covered
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(known) + ids[1:]
    if len(known) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(known) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return covered


def read_lines(text: str | None) -> TextLines:
    """Words are runs of characters other than the space and U+0009 to U+000D; lines end at U+000A."""
    data = (text or "").encode()
    words = data.split()
    repeated = _repeated(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    times = Counter(lines)
    several = np.fromiter((times[line] > 1 for line in lines), bool, len(lines))
    seen: set[bytes] = set()
    copies = np.zeros(len(lines), bool)
    for i in np.nonzero(several)[0]:
        copies[i] = lines[i] in seen
        seen.add(lines[i])
    word_bytes = sum(map(len, words))
    # Continuation bytes never count as characters; all of them lie in words.
    word_chars = word_bytes - (len(data) - len(text or ""))
    counts = [word_bytes and word_chars, sum(data.count(s) for s in SYMBOLS), int(copies.sum()), int(repeated.sum())]
    if not lines:
        return TextLines(0, *counts, np.zeros((0, len(FEATURES))), np.zeros(0, np.int64))
    flat = np.frombuffer(b"\n".join(lines), np.uint8)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    in_word = _WORD_BYTE[flat]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    kinds = _CLASSES[flat]
    total = lambda marks: np.add.reduceat(marks, starts, dtype=np.int64)
    n_words = total(first)
    letters = np.maximum(total(kinds & _LETTER > 0), 1)
    word_starts = np.concatenate(([0], np.cumsum(n_words)[:-1]))
    # Words of a line that occurs again are no repetition within it.
    repeated_share = np.where(several, 0, np.add.reduceat(repeated, word_starts, dtype=np.int64) / n_words)
    features = np.stack([
        np.ones(len(lines)), total(kinds & _UPPER > 0) / letters,
        np.minimum(total(kinds & _SYMBOL > 0) / n_words, 2) / 2, total(kinds & _DIGIT > 0) / np.maximum(sizes, 1),
        repeated_share, copies, n_words < 3], axis=1)
    return TextLines(len(words), *counts, features, sizes)


@dataclass
class LineModel:
    """Scores of a line as content, by feature, and of neighbouring labels (0 boilerplate, 1 content)."""
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a chain of lines (Viterbi decoding); ties are content."""
        scores = (features @ self.weights).tolist()
        (t00, t01), (t10, t11) = self.transitions.tolist()
        junk, content, came = 0.0, 0.0, []
        for i, score in enumerate(scores):
            if i:
                to_junk, to_content = content + t10 >= junk + t00, content + t11 >= junk + t01
                came.append((to_junk, to_content))
                junk, content = (content + t10 if to_junk else junk + t00,
                                 content + t11 if to_content else junk + t01)
            content += score
        labels = np.zeros(len(scores), bool)
        at = content >= junk
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = at
            if i:
                at = came[i - 1][at]
        return labels


def train(chains: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.5) -> LineModel:
    """Fit by gradient ascent on the chains' likelihood; a chain's label holds for all of its lines."""
    model = LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    if len(set(labels)) < 2:
        return model
    longest = max(map(len, chains))
    x = np.zeros((len(chains), longest, len(FEATURES)))
    there = np.zeros((len(chains), longest), bool)
    for i, chain in enumerate(chains):
        x[i, :len(chain)], there[i, :len(chain)] = chain, True
    y = np.array(labels)
    # Both labels weigh the same, however rare one of them is.
    weight = np.where(y == 1, 0.5 / (there[y == 1].sum()), 0.5 / (there[y == 0].sum()))
    moves = there[:, 1:]
    speed_w, speed_t = np.zeros_like(model.weights), np.zeros((2, 2))
    for _ in range(steps):
        emit = np.zeros((len(chains), longest, 2))
        emit[:, :, 1] = np.where(there, x @ model.weights, 0)
        trans = model.transitions
        ahead = np.zeros_like(emit)
        back = np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(ahead[:, t - 1, :1] + trans[0], ahead[:, t - 1, 1:] + trans[1]) + emit[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = emit[:, t + 1] + back[:, t + 1]
            step = np.logaddexp(after[:, :1] + trans[:, 0], after[:, 1:] + trans[:, 1])
            back[:, t] = np.where(there[:, t + 1, None], step, 0)
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        content = np.where(there, np.exp(ahead[:, :, 1] + back[:, :, 1] - whole[:, None]), 0)
        grad = np.einsum("nt,ntf->f", (y[:, None] - content) * there * weight[:, None], x) - 0.001 * model.weights
        grad_t = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pair = np.exp(ahead[:, :-1, a] + trans[a, b] + emit[:, 1:, b] + back[:, 1:, b] - whole[:, None])
                seen = (y == a) & (y == b)
                grad_t[a, b] = ((seen[:, None] - pair) * moves * weight[:, None]).sum() - 0.01 * trans[a, b]
        speed_w = 0.9 * speed_w + rate * grad
        speed_t = 0.9 * speed_t + 0.2 * rate * grad_t
        model.weights = model.weights + speed_w
        model.transitions = model.transitions + speed_t
    return model


def fit_line_model(docs: DataFrame, labels: DataFrame, max_rows: int = 1_000) -> LineModel:
    """Learn the line model from at most ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1). The rows with the
    smallest hashed ids are taken, so the choice never depends on partitioning.
    Without labels of both kinds every line counts as content.
    """
    @F.arrow_udf("array<array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([read_lines(t.as_py()).features.tolist() for t in texts], pa.list_(pa.list_(pa.float64())))

    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features("text").alias("lines")).orderBy("doc_id", "quality").collect())
    chains, marks = [], []
    for row in rows:
        for at in range(0, len(row["lines"]), CHAIN_LINES):
            chains.append(np.array(row["lines"][at:at + CHAIN_LINES]))
            marks.append(row["quality"])
    return train(chains, marks)


_VERDICT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                      ("content_share", pa.float64()), ("kept", pa.bool_())])


def quality_rules(text: Column | str, model: LineModel, min_content: float = 0.5) -> Column:
    """A struct of exact counts, the share of bytes in content lines, and ``kept``.

    A text fails the base rules with under 50 words, or with over half of its
    words in repeated three-word windows. Others are kept when content lines
    hold at least ``min_content`` of the bytes. Null and empty texts have no
    words and are not kept.
    """
    @F.arrow_udf("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                 "base_failed boolean, content_share double, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            read = read_lines(text.as_py())
            failed = read.n_words < MIN_WORDS or 100 * read.n_repeat_words > MAX_REPEATED_PERCENT * read.n_words
            share = float(read.sizes[model.label(read.features)].sum() / max(1, read.sizes.sum()))
            out.append({"n_words": read.n_words, "word_chars": read.word_chars, "n_symbols": read.n_symbols,
                        "n_dup_lines": read.n_dup_lines, "n_repeat_words": read.n_repeat_words,
                        "base_failed": failed, "content_share": share, "kept": not failed and share >= min_content})
        return pa.array(out, _VERDICT)

    return judge.asNondeterministic()(text)
