"""License notices in documents, found by diagonal voting.

Every run of ``k`` consecutive words of a document, as a hash, is joined to the places where a template has
the same run.  The place in the document less the place in the template is a match's diagonal: all runs of one notice
lie on one diagonal, or on neighbouring ones where words were added or left out.  Votes are counted by diagonal,
neighbouring diagonals are merged, and each span with enough votes is compared with its template word by word.

Templates of fewer than ``RUN_WORDS`` words are one run as a whole, so a short phrase matches word for word.
Equal texts are one text until the last step, so many copies cost little.

Words are runs of digits, letters a-z (A-Z is lower-cased first) and non-ASCII characters.  Null and empty texts have
none.  Repeated rows give repeated results.  Templates without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrow_text import LOWER, slices, texts
from shoplens.llm.sharing import shared_when_small
from shoplens.session import ensure_checkpoint_dir

RUN_WORDS = 5
#: Of a template's runs, the share that must vote for a span before it is compared.
VOTES = 0.25
#: Of a template's words, the share that a span must hold in their order.
SHARE = 0.7
#: A template of so many words allows one more word added or left out.
WORDS_A_GAP = 8

_WORD_BYTES = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SLICE_BYTES = 4 << 20
_RUNS_A_ROW = 1 << 16

# Names of licenses, and the opening words of their notices.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
]

PLACES = "array<struct<template: string, label: string, start: bigint, words: bigint, share: double>>"


def known_templates(spark: SparkSession) -> DataFrame:
    """(``template``, ``label``): the phrases and notices above."""
    return spark.createDataFrame([(text, label) for label, text in PHRASES + NOTICES], "template string, label string")


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def run_hashes(ws: list[bytes], size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    known = {w: xxhash.xxh64_intdigest(w, size) for w in set(ws)}
    each = np.fromiter(map(known.__getitem__, ws), np.uint64, len(ws))
    n = max(0, len(ws) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + each[k:k + n]
    return out.view(np.int64)


def _runs(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """(``text_id``, ``place``, ``run``): where each run of words of each text begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, _SLICE_BYTES):
            for text_id, text in zip(batch.column(0), texts(batch.column(1)), strict=True):
                ws = words(text)
                for size in sizes:
                    hashes = run_hashes(ws, size)
                    for begin in range(0, len(hashes), _RUNS_A_ROW):
                        part = pa.array(hashes[begin:begin + _RUNS_A_ROW])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([text_id.as_py()], pa.int64()), pa.array([begin], pa.int64()),
                             pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)],
                            names=["text_id", "begin", "runs"])

    packed = rows.select("text_id", "text").mapInArrow(run, "text_id bigint, begin bigint, runs array<bigint>")
    return packed.select("text_id", "begin", F.posexplode("runs").alias("k", "run")).select(
        "text_id", (F.col("begin") + F.col("k")).alias("place"), "run")


def voted_spans(rows: DataFrame, templates: dict[int, list[bytes]]) -> DataFrame:
    """(``text_id``, ``template``, ``first``, ``last``): the lowest and highest diagonal of spans with enough votes."""
    spark = rows.sparkSession
    places = []
    for number, ws in templates.items():
        size = min(RUN_WORDS, len(ws))
        hashes = run_hashes(ws, size).tolist()
        places += [(number, len(ws) // WORDS_A_GAP, max(1.0, VOTES * len(hashes)), k, h) for k, h in enumerate(hashes)]
    known = spark.createDataFrame(places, "template int, gap int, needed double, at bigint, run bigint")
    sizes = sorted({min(RUN_WORDS, len(ws)) for ws in templates.values()})
    met = _runs(rows, sizes).join(shared_when_small(known), "run")
    # Copies of a text vote at the same places, so each place counts once.
    votes = met.groupBy("text_id", "template", "gap", "needed", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count_distinct("place").alias("votes"))
    along = Window.partitionBy("text_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("gap"), F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    return merged.groupBy("text_id", "template", "needed", "span").agg(
        F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"),
    ).where("votes >= needed").select("text_id", "template", "first", "last")


def compared(ws: list[bytes], template: list[bytes], first: int, last: int) -> tuple[int, int, float] | None:
    """Start, length and share of the template's words that the text holds, in their order, around these diagonals."""
    if first == last and ws[max(0, first):first + len(template)] == template:
        return first, len(template), 1.0
    begin = max(0, first)
    blocks = SequenceMatcher(None, ws[begin:last + len(template)], template, autojunk=False).get_matching_blocks()[:-1]
    if not blocks:
        return None
    start, end = blocks[0].a, blocks[-1].a + blocks[-1].size
    return begin + start, end - start, sum(b.size for b in blocks) / len(template)


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_words``, ``places``) per document; each place names its template and label, where it starts, how
    many words it takes and the share of the template found there.

    ``templates`` has a ``template`` text and a ``label`` in each row; they are few and held by every task.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = (known_templates(spark) if templates is None else templates).select("template", "label").distinct().collect()
    named = {k: (r.template, r.label, words((r.template or "").encode())) for k, r in enumerate(rows)}
    named = {k: v for k, v in named.items() if v[2]}
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))

    spans = voted_spans(narrow, {k: ws for k, (*_, ws) in named.items()}).groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "template"))).alias("spans")).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, _SLICE_BYTES):
            counts, found = [], []
            for body, marks in zip(texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                ws = words(body)
                places = []
                for mark in marks or []:
                    template, label, own = named[mark["template"]]
                    place = compared(ws, own, mark["first"], mark["last"])
                    if place and place[2] >= SHARE:
                        places.append({"template": template, "label": label, "start": place[0], "words": place[1], "share": place[2]})
                counts.append(len(ws))
                found.append(places)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             names=["doc_id", "n_words", "places"])

    kind = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("start", pa.int64()),
                               ("words", pa.int64()), ("share", pa.float64())]))
    marked = narrow.join(shared_when_small(spans), "text_id", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(run, f"doc_id {dict(narrow.dtypes)['doc_id']}, n_words bigint, places {PLACES}")
