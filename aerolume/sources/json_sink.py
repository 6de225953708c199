"""Publishing results as UTF-8 JSON.

Every writer keeps NULL fields as explicit ``null`` and leaves accented text
unescaped.  Non-finite doubles must be cleaned first (see
``aerolume.operators.sanitize``), because JSON has no NaN or infinity.

Two shapes are offered.  JSON Lines (one object per line, written in
parallel as a folder of part files) is the scalable default.  The
single-document form is one file with one array or one object, as a browser
fetches it.  One task writes it, so it is meant only for outputs with a known
bound, such as a top-n report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _sort_key(cols: list[str]) -> Column:
    # Ascending with NULL last: each key becomes (is null, value).
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def _write_file(text: DataFrame, path: str) -> None:
    """Write a text column of one partition as the single file ``path``.

    Spark writes a folder of its own beside the target, whose one part file
    then takes the target's name.  An earlier version is replaced in that
    step, so readers find the old document or the new one, never a part.
    """
    folder = f"{path}.{uuid.uuid4().hex}"
    text.write.text(folder)
    session = text.sparkSession
    hadoop, settings = session._jvm.org.apache.hadoop.fs, session._jsc.hadoopConfiguration()
    system = hadoop.Path(folder).getFileSystem(settings)
    written = system.makeQualified(hadoop.Path(folder))
    parts = [f.getPath() for f in system.listStatus(written) if f.getPath().getName().startswith("part-")]
    overwrite = session.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(written.toUri(), settings).rename(
        parts[0], system.makeQualified(hadoop.Path(path)), overwrite
    )
    system.delete(written, True)


def _write_document(items: DataFrame, key: Column, text: Column, opening: str, closing: str, path: str) -> int:
    """Write ``opening`` + items joined by ',' (in ``key`` order) + ``closing`` as one file.

    Items are serialised in parallel and sorted in the task that writes them,
    which spills what does not fit its memory.  Every row after the first item
    starts with a comma.  Returns the number of items written.
    """
    count = Observation("items")
    rows = items.select(F.lit(1).alias("_part"), key.alias("_key"), text.alias("value")).observe(count, F.count(F.lit(1)).alias("n"))
    frame = items.sparkSession.createDataFrame([(0, opening), (2, closing)], "_part int, value string")
    ordered = rows.unionByName(frame, allowMissingColumns=True).repartition(1).sortWithinPartitions("_part", "_key")
    # In the only partition these numbers are the rows' places: 0 is the opening, 1 the first item.
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    comma = F.when((F.col("_part") == 1) & (F.col("_place") > 1), ",").otherwise("")
    _write_file(placed.select(F.concat(comma, "value").alias("value")), path)
    return int(count.get["n"])


def _counted_write(df: DataFrame, write) -> int:
    obs = Observation("records")
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


def write_json_records(df: DataFrame, path: str, order_by: list[str] | None = None,
                       single_document: bool = False) -> int:
    """Write rows as JSON records, replacing ``path``; returns the number written.

    ``single_document`` writes one JSON array sorted by ``order_by``
    (ascending, NULL last); otherwise one object per line, sorted the same
    way across the part files, written in parallel.
    """
    if not single_document:
        out = df.orderBy(*[F.asc_nulls_last(c) for c in order_by]) if order_by else df
        # Counted above the sort, so the sort's sampling pass is not counted.
        return _counted_write(out, lambda d: d.write.mode("overwrite").options(**_JSON_OPTIONS).json(path))
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)
    key = _sort_key(order_by) if order_by else F.lit(0)
    return _write_document(df, key, record, "[", "]", path)


def write_json_keyed(df: DataFrame, key: str, value: str, path: str,
                     single_document: bool = False) -> int:
    """Write a key -> value mapping, replacing ``path``; returns the number of keys.

    ``single_document`` writes one JSON object holding every key, in key
    order (keys must be unique); otherwise each line is a one-key object.
    """
    pair = F.to_json(F.map_from_arrays(F.array(F.col(key)), F.array(F.col(value))), _JSON_OPTIONS)
    if single_document:
        inner = F.expr("substring(_pair, 2, length(_pair) - 2)")
        items = df.select(F.col(key).alias("_key"), pair.alias("_pair"))
        return _write_document(items, F.col("_key"), inner, "{", "}", path)
    return _counted_write(df.select(pair.alias("value")), lambda d: d.write.mode("overwrite").text(path))


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a file with a single JSON object, replacing ``path``."""
    doc = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS).alias("value"))
    _write_file(doc.coalesce(1), path)
