r"""Finding personal data: fixed patterns, and a network for what they miss.

The patterns find e-mail addresses, IPv4 addresses, payment cards that pass the Luhn check
and international phone numbers.  A bidirectional LSTM over characters with CRF transitions
between labels, trained on labelled spans, adds spans written in other ways, such as a card
with dots or an address with ``(at)``.  Long texts are read in overlapping windows; each
character takes its label from the window in which it lies most centrally.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LEARNED = 96  # characters of a window in training
WINDOW, MARGIN = 256, 16  # characters of a window in use, and of its edges that neighbours decide
CELLS, LABELS = 8, len(KINDS) + 1  # memory cells per direction; label 0 is ordinary text
BATCH = 2048  # windows read at a time

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# A run of digits is tried from its first digit only: if that fails, so do the others.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Found from each ``@`` outwards, which never reads a long word twice."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((start, free))
        at = text.find("@", max(at + 1, free))
    return out


def digits_in(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def holds_up(kind: str, found: str) -> bool:
    """Whether the numbers in a find can be what they look like."""
    if kind == "ip":
        return all(at_most_255(part) for part in re.findall("[0-9]+", found))
    digits = digits_in(found) if kind != "email" else ""
    return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits))


def lookalikes(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all pattern matches, by kind, then start, whatever their numbers are."""
    numbers = (("ip", IP), ("card", CARD), ("phone", PHONE))
    return [("email", a, b) for a, b in emails(text)] + [(kind, *m.span()) for kind, pattern in numbers for m in pattern.finditer(text)]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all pattern matches that hold up, by kind, then start."""
    return [s for s in lookalikes(text) if holds_up(s[0], text[s[1]:s[2]])]


def characters(text: str) -> np.ndarray:
    """Numbers from 1 to 129: ASCII as it is, everything else alike; 0 pads."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points + 1, 129).astype(np.uint8)


class Tagger:
    """A bidirectional LSTM whose gates are piecewise linear, with scores for neighbouring labels."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"out": normal(2 * CELLS, LABELS), "bias": np.zeros(LABELS, np.float32), "next": np.zeros((LABELS, LABELS), np.float32)}
        for way in ("right", "left"):
            letters = normal(130, 4 * CELLS, scale=0.5)
            letters[:, CELLS:2 * CELLS] += 1  # remember at first
            self.weights |= {f"{way}_letters": letters, f"{way}_state": normal(CELLS, 4 * CELLS)}

    def _read(self, way: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each character, ``(places, windows, cells)``, in the order of ``codes``."""
        letters, state = self.weights[f"{way}_letters"], self.weights[f"{way}_state"]
        h, c = np.zeros((2, codes.shape[1], CELLS), np.float32)
        out = np.empty((*codes.shape, CELLS), np.float32)
        for t, code in enumerate(codes):
            z = letters[code]
            z += h @ state
            gates = np.clip(z[:, :3 * CELLS] * 0.25 + 0.5, 0, 1)
            new = np.clip(z[:, 3 * CELLS:], -1, 1)
            before, c = c, gates[:, CELLS:2 * CELLS] * c + gates[:, :CELLS] * new
            squeezed = np.clip(c, -1, 1)
            if keep is not None:
                keep.append((h, before, c, z, gates, new, squeezed))
            h = gates[:, 2 * CELLS:] * squeezed
            out[t] = h
        return out

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Scores of all labels, ``(places, windows, labels)``.  Both directions are read in the same steps."""
        w, windows = self.weights, codes.shape[1]
        # The gates' slope and middle go into the weights, so each gate is just cut off at 0 and 1.
        slope = np.repeat(np.float32([0.25, 1]), [3 * CELLS, CELLS])
        letters = np.concatenate([w["right_letters"], w["left_letters"]]) * slope + np.repeat(np.float32([0.5, 0]), [3 * CELLS, CELLS])
        state = np.stack([w["right_state"], w["left_state"]]) * slope
        least = np.repeat(np.float32([0, -1]), [3 * CELLS, CELLS])
        steps = np.stack([codes, codes[::-1] + np.int64(130)], axis=1)
        h, c = np.zeros((2, 2, windows, CELLS), np.float32)
        out = np.empty((len(codes), 2, windows, CELLS), np.float32)
        for t, step in enumerate(steps):
            z = letters.take(step, axis=0)
            z += h @ state
            np.maximum(np.minimum(z, 1, out=z), least, out=z)
            c *= z[..., CELLS:2 * CELLS]
            c += z[..., :CELLS] * z[..., 3 * CELLS:]
            h = np.maximum(np.minimum(c, 1, out=out[t]), -1, out=out[t])
            h *= z[..., 2 * CELLS:3 * CELLS]
        return out[:, 0] @ w["out"][:CELLS] + out[::-1, 1] @ w["out"][CELLS:] + w["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best labels of windows, ``(places, windows)``, by Viterbi.

        Windows where no label can outweigh ordinary text at any place, even with the best transitions
        into and out of it, are ordinary text throughout and need no search.
        """
        scores, follow = self.scores(codes), self.weights["next"]
        labels = np.zeros(codes.shape, np.int8)
        change = follow - follow[0, 0]
        bonus = change.max() + max(change[1:, 0].max(), 0)
        some = np.flatnonzero((scores[:, :, 1:].max(axis=2) - scores[:, :, 0] + bonus > 0).any(axis=0))
        if not len(some):
            return labels
        scores = scores[:, some]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + follow
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        last = best.argmax(axis=1)
        labels[-1, some] = last
        for t in range(len(back) - 1, -1, -1):
            last = back[t][np.arange(len(last)), last]
            labels[t, some] = last
        return labels

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the labels under the CRF."""
        w, kept = self.weights, {"right": [], "left": []}
        places, windows = codes.shape
        both = np.concatenate([self._read("right", codes, kept["right"]), self._read("left", codes[::-1], kept["left"])[::-1]], axis=2)
        scores = (both @ w["out"] + w["bias"]).astype(np.float64)
        follow = w["next"].astype(np.float64)
        total = lambda x, axis: (m := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - m).sum(axis=axis))
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, places):
            ahead.append(total(ahead[-1][:, :, None] + follow, 1) + scores[t])
            behind.append(total(follow + (scores[places - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        whole = total(ahead[-1], 1)
        error = np.exp(np.array(ahead) + np.array(behind) - whole[:, None])
        error[np.arange(places)[:, None], np.arange(windows), labels] -= 1
        d_next = np.zeros_like(follow)
        for t in range(1, places):
            d_next += np.exp(ahead[t - 1][:, :, None] + follow + (scores[t] + behind[t])[:, None, :] - whole[:, None, None]).sum(axis=0)
        np.add.at(d_next, (labels[:-1].ravel(), labels[1:].ravel()), -1)
        error = (error / windows).astype(np.float32)
        grad = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1)), "next": (d_next / windows).astype(np.float32)}
        d_both = error @ w["out"].T
        for way, seen, d_out in (("right", codes, d_both[:, :, :CELLS]), ("left", codes[::-1], d_both[::-1, :, CELLS:])):
            d_letters, d_state = np.zeros_like(w[f"{way}_letters"]), np.zeros_like(w[f"{way}_state"])
            d_h, d_c = np.zeros((2, windows, CELLS), np.float32)
            for t in range(places - 1, -1, -1):
                h, before, c, z, gates, new, squeezed = kept[way][t]
                d_h = d_h + d_out[t]
                d_c = d_c + d_h * gates[:, 2 * CELLS:] * (np.abs(c) < 1)
                d_z = np.concatenate([d_c * new, d_c * before, d_h * squeezed, d_c * gates[:, :CELLS]], axis=1)
                d_z[:, :3 * CELLS] *= 0.25 * (np.abs(z[:, :3 * CELLS]) < 2)
                d_z[:, 3 * CELLS:] *= np.abs(z[:, 3 * CELLS:]) < 1
                np.add.at(d_letters, seen[t], d_z)
                d_state += h.T @ d_z
                d_h, d_c = d_z @ w[f"{way}_state"].T, d_c * gates[:, CELLS:2 * CELLS]
            grad |= {f"{way}_letters": d_letters, f"{way}_state": d_state}
        return grad


def rewritten(kind: str, found: str, draw: np.random.Generator) -> str:
    """The same data, written in a way that people use and the patterns miss."""
    if kind == "email":
        user, _, domain = found.partition("@")
        dot = draw.choice([".", ".", " dot ", "[dot]", "(dot)"])
        return user + draw.choice(["(at)", " (at) ", " at ", "[at]", " [at] "]) + domain.replace(".", dot)
    if kind == "ip":
        return found.replace(".", draw.choice([",", "[.]", " . "]))
    if kind == "phone":
        return draw.choice(["", "00", "+"]) + re.sub("[^0-9]+", draw.choice(["/", ".", " / "]), found[1:].strip()) if draw.random() < 0.7 else found[1:]
    return draw.choice([".", "/", " - ", "  "]).join(re.findall(".{1,4}", digits_in(found)))


def labelled_windows(texts: list[str], seed: int = 3, plain: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows around what looks like personal data, most of it rewritten, and windows without any.

    Numbers that fail their checks count as well: the network learns what such data look like, and the
    checks follow later.
    """
    draw = np.random.default_rng(seed)
    codes, labels = [], []

    def add(text: str, spans: list[tuple[str, int, int]], start: int) -> None:
        part = characters(text[start:start + LEARNED])
        mark = np.zeros(LEARNED, np.int64)
        for kind, a, b in spans:
            mark[max(a - start, 0):max(b - start, 0)] = KINDS.index(kind) + 1
        codes.append(np.pad(part, (0, LEARNED - len(part))))
        labels.append(mark)

    for text in texts:
        spans = [s for s in lookalikes(text) if s[0] == "email" or 7 <= len(digits_in(text[s[1]:s[2]])) <= 19 or s[0] == "ip"]
        for kind, a, b in spans:
            new = rewritten(kind, text[a:b], draw) if draw.random() < 0.7 else text[a:b]
            before = max(a - int(draw.integers(8, LEARNED - 24)), 0)
            around = text[before:a]
            if not any(x < a and y > before for _, x, y in spans if (x, y) != (a, b)):
                tail = min((x for _, x, _ in spans if x >= b), default=len(text))
                add(around + new + text[b:min(tail, b + LEARNED)], [(kind, len(around), len(around) + len(new))], 0)
        tricky = [m.start() for m in re.finditer(r"[0-9@=]+|\bat\b", text)][:20]
        for start in [int(x) for x in draw.integers(0, len(text), plain)] + [max(x - int(draw.integers(5, 60)), 0) for x in tricky]:
            if not any(a < start + LEARNED and b > start for _, a, b in spans):
                add(text, [], start)
    return np.array(codes).reshape(-1, LEARNED), np.array(labels).reshape(-1, LEARNED)


def fit_tagger(texts: list[str], steps: int = 300, batch: int = 192, rate: float = 0.02, seed: int = 3) -> Tagger:
    """A tagger from the labelled windows of some texts, by Adam."""
    tagger, draw = Tagger(seed), np.random.default_rng(seed)
    codes, labels = labelled_windows(texts, seed)
    if not labels.any():
        tagger.weights["bias"][0] = 100.0  # nothing was labelled: everything is ordinary text
        return tagger
    marked = np.flatnonzero(labels.any(axis=1))
    mean, square = ({k: np.zeros_like(v) for k, v in tagger.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = np.concatenate([draw.choice(marked, batch // 2), draw.integers(0, len(codes), batch // 2)])
        for k, g in tagger.gradients(codes[some].T, labels[some].T).items():
            g = np.clip(g, -5, 5)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            tagger.weights[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans by the network alone.  Labels of all windows are put together before spans are read off."""
    codes = [characters(t) for t in texts]
    sizes = np.array([len(c) for c in codes], np.int64)
    step = WINDOW - 2 * MARGIN
    counts = np.maximum(-(-(sizes - 2 * MARGIN) // step), 1) * (sizes > 0)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate([*codes, np.zeros(WINDOW, np.uint8)])
    owner = np.repeat(np.arange(len(texts)), counts)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    labels = np.zeros(len(flat), np.int8)
    places = np.arange(WINDOW)[:, None]
    for a in range(0, len(owner), BATCH):
        who, where = owner[a:a + BATCH], first[a:a + BATCH]
        at = starts[who] + where + places
        inside = where + places < sizes[who]
        found = tagger.decode(np.where(inside, flat[np.minimum(at, len(flat) - 1)], 0))
        # The edges belong to the neighbours, except at the ends of a text.
        central = inside & ((places >= MARGIN) | (where == 0)) & ((places < WINDOW - MARGIN) | (where + WINDOW >= sizes[who]))
        marked = central & (found > 0)
        labels[at[marked]] = found[marked]
    out = []
    edges = np.flatnonzero(np.diff(labels)) + 1
    for i in range(len(texts)):
        a, b = np.searchsorted(edges, [starts[i], starts[i + 1]], side="right")
        cuts = [int(starts[i]), *edges[a:b].tolist(), int(starts[i + 1])]
        out.append([(KINDS[labels[x] - 1], x - int(starts[i]), y - int(starts[i])) for x, y in zip(cuts, cuts[1:]) if x < y and labels[x]])
    return out


# How far a find may reach: the data with any of the separators that people put between their parts.
REACH = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]?(?:@|at)[)\]]? ?[A-Za-z0-9-]++(?:(?:\.|\[dot\]|\(dot\)| dot )[A-Za-z0-9-]++)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?[\[(]?[.,][\])]? ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./_-]{0,3}[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])\+?[0-9](?:[ ()./-]{0,3}[0-9]){8,14}(?![0-9])"),
}
AROUND = 100  # characters before and after a find in which its ends are looked for


def added_spans(text: str, found: list[tuple[str, int, int]], base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The network's finds with exact ends, where their numbers hold up and no pattern match is touched.

    Long numbers that the card pattern has refused are not searched for a part that would pass.
    """
    out: list[tuple[str, int, int]] = []
    if found:
        base = base + [("card", *m.span()) for m in CARD.finditer(text) if len(digits_in(m[0])) >= 13]
    for kind, a, b in found:
        for match in REACH[kind].finditer(text, max(a - AROUND, 0), b + AROUND):
            x, y = match.span()
            free = not any(low < y and high > x for _, low, high in base + out)
            if x < b and y > a and free and holds_up(kind, match[0]):
                out.append((kind, x, y))
    return out


SPANS = "array<struct<kind: string, start: int, end: int, added: boolean>>"


def find_personal_data(documents: DataFrame, tagger: Tagger, name: str = "personal_data") -> DataFrame:
    """Add ``name``: all spans of personal data in the whole text, by kind, then start.

    Places are code points, ends exclusive; ``added`` tells the network's spans from pattern matches.
    Null and empty texts have none.  A column ``name`` is replaced; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])

    def find(text: pa.Array) -> pa.Array:
        out, texts, held = [], [], 0

        def flush() -> None:
            for t, found in zip(texts, tagged_spans(shared.value, texts)):
                base = base_spans(t)
                every = [(*s, False) for s in base] + [(*s, True) for s in added_spans(t, found, base)]
                out.append([dict(zip(("kind", "start", "end", "added"), s)) for s in sorted(every, key=lambda s: (KINDS.index(s[0]), s[1]))])
            texts.clear()

        for t in text:
            texts.append(t.as_py() or "")
            held += len(texts[-1])
            if held > 1_000_000:
                flush()
                held = 0
        flush()
        return pa.array(out, pa.list_(span))

    return documents.withColumn(name, F.arrow_udf(find, SPANS)("text"))
