"""Write JSON documents that contain arbitrarily large lists."""

import json
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    lit,
    row_number,
    to_json,
    try_element_at,
    when,
)

from snaphist.functions.columns import literal_map
from snaphist.session import create_small_df
from snaphist.storage import files


@dataclass(frozen=True)
class ListPlaceholder:
    """Placeholder replaced with the sorted items of the list `name` when the document is written."""

    name: str


@dataclass(frozen=True)
class Document:
    """A JSON document whose `ListPlaceholder` values are filled from rows of a `list` name and a string `item`."""

    content: dict[str, Any]
    items: DataFrame | None = None

    def create(self, spark: SparkSession, path: str) -> None:
        """Create the file atomically. A Spark task streams the items to it without collecting them in memory."""
        marker, slots = uuid4().hex, {}

        def encode_placeholder(placeholder: ListPlaceholder) -> list[str]:
            slots[placeholder.name] = 2 * len(slots) + 1
            return [marker]

        template = json.dumps(
            self.content, ensure_ascii=False, default=encode_placeholder
        )
        if not slots:
            files.create_text_file(spark, path, template)
            return
        fragments = [
            (2 * index, None, part)
            for index, part in enumerate(template.split(f'"{marker}"'))
        ]
        item_df = self.items.select(
            try_element_at(literal_map(slots, "int"), "list").alias("place"), "item"
        ).dropna()
        df = create_small_df(
            spark, fragments, "place int, item string, text string"
        ).unionByName(item_df, True)
        comma = when(
            row_number().over(Window.partitionBy("place").orderBy("item")) > 1, ","
        ).otherwise("")
        encoded = btrim(to_json(array("item")), lit("[]"))
        tmp_dir = files.join(path.rpartition("/")[0], f"_draft-{marker}")
        df.repartition(1).select(coalesce("text", concat(comma, encoded))).write.text(
            tmp_dir, "none", lineSep=" "
        )
        (part_file,) = (
            name
            for name in files.list_folder(spark, tmp_dir)
            if name.startswith("part-")
        )
        files.move(spark, files.join(tmp_dir, part_file), path)
        files.remove_folder(spark, tmp_dir)
