"""Text in images: run a caller-supplied recogniser over a table of image files.

The recogniser is a plain Python function ``bytes -> list of word dicts`` (text, conf,
left, top, width, height). It runs inside ``mapInPandas`` on the executors, one image at
a time, so images are never gathered anywhere; an empty or unreadable file gives one
error row instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ship_package

WORD_SCHEMA = ("path string, text string, conf double, left int, top int, width int, height int, error string")

Recogniser = Callable[[bytes], list[dict]]


def image_files(listing: DataFrame, extensions: tuple[str, ...] = (".png",)) -> DataFrame:
    """Keep files whose path ends in one of ``extensions``, case ignored; columns unchanged."""
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | F.lower(F.col("path")).endswith(ext.lower())
    return listing.where(cond)


def image_words(images: DataFrame, recognise: Recogniser) -> DataFrame:
    """One row per recognised word (or one error row per image that could not be read)."""

    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                if content is None or len(content) == 0:
                    out.append({"path": path, "error": "empty"})
                    continue
                try:
                    words = recognise(bytes(content))
                except Exception as err:  # a bad file must not stop the other images
                    out.append({"path": path, "error": f"unreadable: {type(err).__name__}"})
                    continue
                for w in words:
                    out.append({"path": path, "text": w.get("text"), "conf": w.get("conf"), "left": w.get("left"),
                                "top": w.get("top"), "width": w.get("width"), "height": w.get("height"),
                                "error": None})
            frame = pd.DataFrame(out, columns=["path", "text", "conf", "left", "top", "width", "height", "error"])
            for c in ("left", "top", "width", "height"):
                frame[c] = frame[c].astype("Int32")
            frame["conf"] = frame["conf"].astype("float64")
            yield frame

    ship_package(images.sparkSession)
    return images.select("path", "content").mapInPandas(run, WORD_SCHEMA)


def confident_word_boxes(words: DataFrame, min_conf: int = 60) -> DataFrame:
    """Words whose whole-number confidence exceeds ``min_conf``, with box corners; error rows are kept."""
    keep = (F.col("error").isNotNull()) | (F.floor(F.col("conf")) > F.lit(min_conf))
    return words.where(keep).select(
        "path", "text", "conf", "left", "top", "width", "height",
        (F.col("left") + F.col("width")).alias("right"), (F.col("top") + F.col("height")).alias("bottom"), "error")
