"""Finding devices in any text of a row, and blanking them in response bodies that other devices share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvlake.functions import contracts as C

#: Stands in a body where an erased device stood: well formed, but without a single required metric.
BLANK_DEVICE = '{"deviceSn":"","deviceType":"","deviceState":0,"collectionTime":0,"dataList":[]}'


def mentions(text: Column, serials: Sequence[str]) -> Column:
    """Whether a text contains a serial, also inside longer text; false for null."""
    return reduce(Column.__or__, (F.coalesce(text.contains(s), F.lit(False)) for s in serials))


def without_devices(body: Column, serials: Sequence[str]) -> Column:
    """A response body without the devices of ``serials``, as text; null if nothing of others would be left.

    Entries of the device list that contain a serial are blanked in their places, so
    the others keep theirs, and the body stays as valid as it was.  Serials in the
    text fields around the list are cut out; other fields that contain one become
    null.  The result is null, too, for a body that is not one JSON object with
    such a list, or where a serial cannot be cut out.
    """
    def has(value: Column) -> Column:
        return mentions(F.to_json(value), serials)

    def cleaned(name: Column, value: Column) -> Column:
        blank = F.parse_json(F.lit(BLANK_DEVICE))
        devices = F.transform(C.as_array(value), lambda d: F.when(has(d), blank).otherwise(d))
        text = reduce(lambda t, s: F.replace(t, F.lit(s), F.lit("")), serials, F.try_variant_get(value, "$", "string"))
        as_json = F.try_variant_get(F.try_parse_json(F.to_json(F.array(text))), "$[0]", "variant")
        return (F.when(name == "deviceDataList", F.to_variant_object(devices)).when(~has(value), value)
                .when(C.json_type(value) == "STRING", as_json).otherwise(F.parse_json(F.lit("null"))))

    parsed = C.parse(body)
    others = F.exists(C.as_array(F.try_variant_get(parsed, "$.deviceDataList", "variant")), lambda d: ~has(d))
    edited = F.to_json(F.transform_values(C.as_object(parsed), cleaned))
    return F.when(others & ~mentions(edited, serials), edited)
