"""Fill-in-the-middle examples: a model sees what comes before and after a gap.

A text of ``n`` units, each a word with the white space before it, is cut at two
drawn ranks into prefix, middle and suffix, and the middle moves to the end
behind markers.  The cuts are found in an indexable skip list: its lowest lane
has one node per unit, and each express lane above joins ``STRIDE`` nodes of the
lane below, carrying how many units and how many code points they span.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.text import id_field, map_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
STRIDE = 16


class SkipList:
    """Units of a text, reachable by rank in a number of steps that grows with
    the logarithm of the text's length."""

    def __init__(self, text: str):
        points = np.fromiter(map(len, UNIT.findall(text)), np.int64)
        self.size = len(points)
        self.lanes = [(np.ones_like(points), points)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def reach(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
        return points


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4")[:4].tolist()


def rearrange(doc_id: object, text: str, rate: int, suffix_first: int, seed: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    first, second, turn, order = _draws(seed, doc_id)
    units = SkipList(text)
    if not text or turn % 100 >= rate or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return units.size, "plain", None, None, text
    start, end = map(units.reach, sorted(h % (units.size + 1) for h in (first, second)))
    before, middle, after = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return units.size, "spm", start, end - start, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return units.size, "psm", start, end - start, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def transform(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 50,
              suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row.

    About ``rate`` per cent of the texts are rearranged, and of those about
    ``suffix_first`` per cent start with the suffix (form ``spm``, the others
    ``psm``).  Empty texts, null ones among them, and texts that hold a marker
    stay ``plain``: unchanged and without cut positions.  Draws depend on the seed
    and the id, so reruns agree, repeated rows get the same form, and a null id
    draws like an empty one.
    """
    def work(rows):
        for doc_id, text in rows:
            yield doc_id, *rearrange(doc_id, text.decode("utf-8", "replace"), rate, suffix_first, seed)

    schema = (f"{id_field(docs, id_col)},n long,form string,prefix_chars long,middle_chars long,"
              "output string")
    return map_texts(docs, id_col, text_col, schema, work).withColumnRenamed(id_col, "doc_id")


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form.  Rearranged texts hold no
    markers of their own, so the three markers part the output exactly."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(output))
