"""What the delivered documents say about their schemas: readiness for a new one, and their real structure."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions.calendar import month_of
from postroom.operators.dedupe import dedupe
from postroom.operators.validation import assess, conforms, parsed_by, safe_text, spread
from postroom.plans.intake import registry_of
from postroom.sources.tables import load_table


def schema_upgrade_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per sender and month, how many accepted files would fail under the newest schema version.

    Both versions are checked where a row is read, and only verdicts are shuffled. Files that declare
    the newest version have passed it already."""
    registry = registry_of(spark, root)
    newest = load_table(spark, root, "xsd_schemas").orderBy(F.desc("published_at"), F.desc("schema_id")).select("schema_id").first()
    rows = assess(spread(load_table(spark, root, "inbound_messages")), registry).where("is_valid")
    if newest is None:
        ready = F.lit(None).cast("boolean")
    else:
        older = F.when(F.col("schema_id") != newest.schema_id, safe_text(F.col("xml")))
        rows = rows.select("*", F.explode(F.array(parsed_by(registry.xsd_paths[newest.schema_id], older))).alias("again"))
        ready = (F.col("schema_id") == newest.schema_id) | conforms(F.col("again"))
    files = rows.select("source_id", F.col("doc.sender_id").alias("sender_id"), month_of("received_at").alias("month"), ready.alias("ready"))
    return dedupe(files, ["source_id"]).groupBy("sender_id", "month").agg(
        F.count(F.lit(1)).alias("n_accepted"), F.count_if(~F.col("ready")).alias("n_failing")
    )


ELEMENTS = "array<struct<path: string, parent: string, n_elements: bigint, n_parents: bigint, fewest: bigint, most: bigint, all_integers: boolean>>"


def element_counts(documents: DataFrame) -> DataFrame:
    """Add to rows of ``source_id, xml`` their ``elements``: for each path how many there are, in how many
    elements of the parent path, and the fewest and most in one of those. Null for texts without a
    well-formed document; the text itself is dropped."""

    def counted(batches: Iterator) -> Iterator:
        import re
        import xml.parsers.expat

        import pandas as pd

        integer = re.compile("-?[0-9]+")

        def walk(text: str) -> list[dict] | None:
            found: dict[str, dict] = {}
            # Open elements: path, text so far (None once a child is seen), children by path.
            above: list[list] = [["", None, {}]]

            def start(name, attributes):
                parent = above[-1]
                path = f"{parent[0]}/{name}" if parent[0] else name
                parent[1] = None
                parent[2][path] = parent[2].get(path, 0) + 1
                above.append([path, [], {}])

            def chars(data):
                if above[-1][1] is not None:
                    above[-1][1].append(data)

            def close(children, parent):
                for path, n in children.items():
                    seen = found.setdefault(path, {"path": path, "parent": parent, "n_elements": 0, "n_parents": 0, "fewest": n, "most": n, "all_integers": True})
                    seen["n_elements"] += n
                    seen["n_parents"] += 1
                    seen["fewest"], seen["most"] = min(seen["fewest"], n), max(seen["most"], n)

            def end(name):
                path, held, children = above.pop()
                close(children, path)
                if held is None or not integer.fullmatch("".join(held).strip()):
                    no_integers.add(path)

            no_integers: set[str] = set()
            parser = xml.parsers.expat.ParserCreate()
            parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, chars
            try:
                parser.Parse(text, True)
            except xml.parsers.expat.ExpatError:
                return None
            close(above[0][2], None)
            for path in no_integers:
                found[path]["all_integers"] = False
            return list(found.values())

        for batch in batches:
            yield pd.DataFrame({"source_id": batch["source_id"], "elements": [None if x is None else walk(x) for x in batch["xml"]]})

    texts = documents.select("source_id", safe_text(F.col("xml")).alias("xml"))
    return texts.mapInPandas(counted, f"source_id string, elements {ELEMENTS}")


def xml_structure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which elements the delivered documents really hold, valid or not, as a basis for an XSD.

    Each document is walked where it is read, so the shuffle that drops redelivered files carries
    counts instead of texts."""
    counts = dedupe(element_counts(spread(load_table(spark, root, "inbound_messages"))), ["source_id"])
    paths = counts.select(F.inline("elements")).groupBy("path", "parent").agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum("n_elements").alias("n_elements"), F.sum("n_parents").alias("n_parents"),
        F.min("fewest").alias("fewest"), F.max("most").alias("most"), F.bool_and("all_integers").alias("all_integers"),
    )
    parents = paths.select(F.col("path").alias("parent"), F.col("n_elements").alias("n_all"))
    # Fewer parents with such elements than parents at all: some have none.
    least = F.when(F.col("n_parents") < F.col("n_all"), 0).otherwise(F.col("fewest")).cast("bigint")
    return paths.join(parents, "parent", "left").select(
        "path", "n_documents", "n_elements", least.alias("min_per_parent"), F.col("most").alias("max_per_parent"), "all_integers"
    )
