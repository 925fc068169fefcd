"""Extract the title and author from MARC XML."""

from __future__ import annotations

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# MARC 21 fields and subfields: title proper with its remainder, and the main author's name.
TITLE_TAG, TITLE_CODES = "245", ("a", "b")
AUTHOR_TAG, AUTHOR_CODES = "100", ("a",)


def marc_fields(marc: Column | str) -> Column:
    """Parse each record once into a struct of ``status`` (ok, missing or malformed), ``title`` and ``author``.

    Title subfields are concatenated in document order, and only the first author is returned. Both are
    empty unless the whole record is well-formed. Spark's ``xpath`` is unsuitable here: it fails the job
    on a single malformed record and reparses the XML for every path.
    """

    # Nested functions are serialized by value, so executors don't need this package installed.
    def parse_record(xml: bytes | None) -> tuple[str, str, str]:
        if xml is None:
            return "missing", "", ""
        # Use Expat directly so namespace prefixes are treated as part of the name and need no declaration.
        builder = ElementTree.TreeBuilder()
        parser = expat.ParserCreate("utf-8")
        parser.StartElementHandler, parser.EndElementHandler = (
            builder.start,
            builder.end,
        )
        parser.CharacterDataHandler = builder.data
        try:
            parser.Parse(xml, True)
        except expat.ExpatError:
            return "malformed", "", ""
        root = builder.close()
        fields = [
            element
            for element in root.iter()
            if element.get("tag") in (TITLE_TAG, AUTHOR_TAG)
        ]

        def get_subfields(tag: str, codes: tuple[str, ...]) -> list[str]:
            matching_fields = [field for field in fields if field.get("tag") == tag]
            subfields = [
                child
                for field in matching_fields
                for child in field
                if child.get("code") in codes
            ]
            if len(matching_fields) > 1:
                # Fields may be nested, so restore document order.
                subfields = filter(set(subfields).__contains__, root.iter())
            return ["".join(subfield.itertext()) for subfield in subfields]

        return (
            "ok",
            "".join(get_subfields(TITLE_TAG, TITLE_CODES)),
            "".join(get_subfields(AUTHOR_TAG, AUTHOR_CODES)[:1]),
        )

    @arrow_udf("status string, title string, author string")
    def parse_records(records: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [(name, pa.string()) for name in ("status", "title", "author")]
        )
        return pa.array(
            [parse_record(xml) for xml in records.cast(pa.large_binary()).to_pylist()],
            result_type,
        )

    # Mark the UDF nondeterministic to prevent predicate pushdown on its result, which would parse every record twice.
    return parse_records.asNondeterministic()(marc)
