"""The metric catalog and the granularities: one spec from which schemas, key maps
and validation rules are generated.

The catalog is a small, fixed configuration table (49 rows).  Jobs read it from
the ``metric_catalog`` table; ``DEFAULT_CATALOG`` is the inverter's own catalog,
used when no table is given and to fix the column order of the lake schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Metric:
    vendor_key: str
    column: str
    unit: str
    position: int | None  # 1-45 for realtime metrics, None for period keys
    request_chunk: int | None  # intraday request (1-9) that asks for the key
    required_realtime: bool
    period_key: bool


# The inverter's 45 realtime metrics, in catalog order: (vendor key, column, unit).
# These names are the vendor's API keys and the lake's column names.
_REALTIME = [
    ("RatedPower", "rated_power", "W"),
    ("DCVoltagePV1", "dc_voltage_pv1", "V"),
    ("DCVoltagePV2", "dc_voltage_pv2", "V"),
    ("DCVoltagePV3", "dc_voltage_pv3", "V"),
    ("DCVoltagePV4", "dc_voltage_pv4", "V"),
    ("DCVoltagePV5", "dc_voltage_pv5", "V"),
    ("DCVoltagePV6", "dc_voltage_pv6", "V"),
    ("DCVoltagePV7", "dc_voltage_pv7", "V"),
    ("DCVoltagePV8", "dc_voltage_pv8", "V"),
    ("DCCurrentPV1", "dc_current_pv1", "A"),
    ("DCCurrentPV2", "dc_current_pv2", "A"),
    ("DCCurrentPV3", "dc_current_pv3", "A"),
    ("DCCurrentPV4", "dc_current_pv4", "A"),
    ("DCCurrentPV5", "dc_current_pv5", "A"),
    ("DCCurrentPV6", "dc_current_pv6", "A"),
    ("DCCurrentPV7", "dc_current_pv7", "A"),
    ("DCCurrentPV8", "dc_current_pv8", "A"),
    ("DCPowerPV1", "dc_power_pv1", "W"),
    ("DCPowerPV2", "dc_power_pv2", "W"),
    ("DCPowerPV3", "dc_power_pv3", "W"),
    ("DCPowerPV4", "dc_power_pv4", "W"),
    ("DCPowerPV5", "dc_power_pv5", "W"),
    ("DCPowerPV6", "dc_power_pv6", "W"),
    ("DCPowerPV7", "dc_power_pv7", "W"),
    ("DCPowerPV8", "dc_power_pv8", "W"),
    ("ACVoltageRUA", "ac_voltage_rua", "V"),
    ("ACVoltageSVB", "ac_voltage_svb", "V"),
    ("ACVoltageTWC", "ac_voltage_twc", "V"),
    ("ACCurrentRUA", "ac_current_rua", "A"),
    ("ACCurrentSVB", "ac_current_svb", "A"),
    ("ACCurrentTWC", "ac_current_twc", "A"),
    ("ACOutputFrequencyR", "ac_output_frequency_r", "Hz"),
    ("TotalActiveACOutputPower", "total_active_ac_output_power", "W"),
    ("ABLineVoltage", "ab_line_voltage", "V"),
    ("BCLineVoltage", "bc_line_voltage", "V"),
    ("ACLineVoltage", "ac_line_voltage", "V"),
    ("TotalActiveProduction", "total_active_production", "kWh"),
    ("DailyActiveProduction", "daily_active_production", "kWh"),
    ("InverterOutputPowerL1", "inverter_output_power_l1", "W"),
    ("InverterOutputPowerL2", "inverter_output_power_l2", "W"),
    ("InverterOutputPowerL3", "inverter_output_power_l3", "W"),
    ("TotalGridFeedIn", "total_grid_feed_in", "kWh"),
    ("TotalEnergyPurchased", "total_energy_purchased", "kWh"),
    ("TotalConsumptionPower", "total_consumption_power", "W"),
    ("TotalConsumption", "total_consumption", "kWh"),
]

# The 12 realtime keys a snapshot reading must carry; the other 33 default to 0.0.
_REQUIRED = {
    "RatedPower", "DCVoltagePV1", "DCCurrentPV1", "DCPowerPV1", "ACVoltageRUA",
    "ACCurrentRUA", "ACOutputFrequencyR", "TotalActiveACOutputPower", "ABLineVoltage",
    "TotalActiveProduction", "DailyActiveProduction", "TotalConsumptionPower",
}

# History-only period keys (daily, monthly, yearly totals) and the columns they fill.
_PERIOD = [
    ("Production", "total_active_production"),
    ("GridFeed-in", "total_grid_feed_in"),
    ("Consumption", "total_consumption"),
    ("ElectricityPurchasing", "total_energy_purchased"),
]

METRICS_PER_CHUNK = 5  # an intraday history request asks for five metrics


def _default_metrics() -> list[Metric]:
    out = [
        Metric(k, c, u, i, (i - 1) // METRICS_PER_CHUNK + 1, k in _REQUIRED, False)
        for i, (k, c, u) in enumerate(_REALTIME, start=1)
    ]
    out += [Metric(k, c, "kWh", None, None, False, True) for k, c in _PERIOD]
    return out


@dataclass(frozen=True)
class MetricCatalog:
    metrics: tuple[Metric, ...]

    @property
    def realtime(self) -> list[Metric]:
        """The realtime metrics (every key that is not a period key), in catalog order."""
        return sorted((m for m in self.metrics if not m.period_key),
                      key=lambda m: (m.position is None, m.position or 0, m.column))

    @property
    def realtime_keys(self) -> list[str]:
        return [m.vendor_key for m in self.realtime]

    @property
    def required_keys(self) -> list[str]:
        return [m.vendor_key for m in self.realtime if m.required_realtime]

    @property
    def columns(self) -> list[str]:
        """The 45 metric columns of a wide reading, in catalog order."""
        return [m.column for m in self.realtime]

    @property
    def history_keys(self) -> list[str]:
        """Every key a history item may carry (realtime and period keys)."""
        return [m.vendor_key for m in self.metrics]

    @property
    def key_to_column(self) -> dict[str, str]:
        return {m.vendor_key: m.column for m in self.metrics}

    @property
    def period_columns(self) -> list[str]:
        """Energy columns of the period-total tables, in their table order."""
        return [c for _, c in _PERIOD]

    def chunk_keys(self) -> list[list[str]]:
        """Vendor keys of intraday requests 1..n, in catalog order."""
        n = max(m.request_chunk or 0 for m in self.realtime)
        return [[m.vendor_key for m in self.realtime if m.request_chunk == c] for c in range(1, n + 1)]

    def with_optional(self, columns: dict[str, str]) -> "MetricCatalog":
        """This catalog with further realtime keys, none of them required; ``columns`` names the column of each."""
        known = self.realtime_keys
        return MetricCatalog((*self.metrics, *(Metric(key, column, "", None, None, False, False) for key, column in columns.items() if key not in known)))

    @staticmethod
    def from_table(df: DataFrame, max_rows: int = 10_000) -> "MetricCatalog":
        """Load the catalog from a ``metric_catalog`` table.

        The table is configuration, not data: its size is checked before it is
        brought to the driver to generate column expressions.
        """
        rows = df.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"metric catalog has more than {max_rows} rows")
        known = {m.column: m for m in _default_metrics() if not m.period_key}
        metrics = []
        for r in rows:
            period = bool(r["period_key"])
            position, chunk = r["position"], r["request_chunk"]
            if not period:
                # Position and request chunk may be missing; the column's place in the
                # lake schema (or, for a new column, the end) stands in.
                default = known.get(r["column_name"])
                if position is None:
                    position = default.position if default else None
                if chunk is None:
                    chunk = default.request_chunk if default else (
                        (position - 1) // METRICS_PER_CHUNK + 1 if position else None)
            metrics.append(Metric(r["vendor_key"], r["column_name"], r["unit"], position, chunk,
                                  bool(r["required_realtime"]), period))
        return MetricCatalog(tuple(metrics))


DEFAULT_CATALOG = MetricCatalog(tuple(_default_metrics()))

# Lake identity columns, shared by readings and period totals.
BASE_FIELDS = [
    T.StructField("device_sn", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("device_state", T.IntegerType()),
    T.StructField("collection_time", T.LongType()),
    T.StructField("granularity", T.IntegerType()),
    T.StructField("source", T.StringType()),
]
BASE_COLUMNS = [f.name for f in BASE_FIELDS]
READING_KEY = ["device_sn", "collection_time"]
TOTALS_KEY = ["device_sn", "granularity", "collection_time"]


def readings_schema(catalog: MetricCatalog = DEFAULT_CATALOG) -> T.StructType:
    """Lake readings: 6 identity columns and the 45 metrics."""
    return T.StructType(BASE_FIELDS + [T.StructField(c, T.DoubleType()) for c in catalog.columns])


def totals_schema(catalog: MetricCatalog = DEFAULT_CATALOG) -> T.StructType:
    """Lake period totals: 6 identity columns and the 4 energy columns."""
    return T.StructType(BASE_FIELDS + [T.StructField(c, T.DoubleType()) for c in catalog.period_columns])


def serving_schema(lake: T.StructType) -> T.StructType:
    """A serving table is its lake table with a leading ``time`` column."""
    return T.StructType([T.StructField("time", T.TimestampType())] + list(lake.fields))


@dataclass(frozen=True)
class Granularity:
    level: int
    name: str
    label_format: str  # padded request label
    default_start: str
    topic: str
    chunk_days: int | None  # serving chunk in days (None: calendar years)
    chunk_years: int | None
    compress_after: str | None  # interval, or None when never compressed
    keep_for: str


# The four history granularities: request label format, default backfill start,
# topic, serving chunk size, compression age and retention.
GRANULARITIES = {
    1: Granularity(1, "intraday", "yyyy-MM-dd", "2026-04-01", "h1_data", 1, None, "7 days", "7 days"),
    2: Granularity(2, "daily", "yyyy-MM-dd", "2026-04-01", "h2_data", 30, None, "90 days", "365 days"),
    3: Granularity(3, "monthly", "yyyy-MM", "2026-04", "h3_data", None, 1, "1 years", "5 years"),
    4: Granularity(4, "yearly", "yyyy", "2026", "h4_data", None, 10, None, "20 years"),
}

REALTIME_TOPIC = "raw_data"
DEAD_LETTER_TOPIC = "dead_letter"
