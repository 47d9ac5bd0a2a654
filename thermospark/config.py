"""Domain constants. Every operator takes these as overridable parameters."""

from __future__ import annotations

import datetime as _dt

# Topic prefixes the capture listener accepts (case-sensitive, byte for byte).
ALLOWED_TOPIC_PREFIXES = ("pharma/production/", "pharma/coldchain/")

# Keys a machine payload must carry before it is wrapped into an envelope.
REQUIRED_PAYLOAD_KEYS = ("timestamp", "machine_id", "machine_type")

# Keys an envelope must carry.
REQUIRED_ENVELOPE_KEYS = ("raw_hash", "received_at", "mqtt_topic", "payload")

# Envelope defaults applied only when the key is absent.
DEFAULT_BROKER_ALIAS = "mqtt-edge-042"
DEFAULT_QOS = 0
DEFAULT_RETAINED = False

# Signal profile used to classify captured messages. Order matters: keywords are
# tested first, then signal fields, then suppliers (only the first supplier found counts).
MACHINE_KEYWORDS = (
    "lyophilizer", "freeze_dryer", "filling_line", "autoclave", "blister_packer", "cip_skid",
    "hvac_cold_room", "compressor", "conveyor", "sensor", "plc", "scada", "batch", "lot",
)
SIGNAL_FIELDS = (
    "temperature_c", "humidity_pct", "pressure_bar", "vibration_mm_s", "motor_current_a", "rpm",
    "state", "alarm_code", "batch_id", "lot_id", "machine_id", "oee", "cycle_count",
)
KNOWN_SUPPLIERS = (
    "Arctelis", "Nordvane", "Kelvix Controls", "Thermaro", "Veltrasys", "Oranjo Automation",
    "Pellucid Instruments", "Brumac",
)

# Machine types judged against the fixed cold range by the distributed daily job.
COLD_MACHINE_TYPES = ("hvac_cold_room", "sensor")
COLD_RANGE_C = (2.0, 8.0)

# Default largest gap, in seconds, that keeps two out-of-range readings in one excursion.
EXCURSION_MAX_GAP_SECONDS = 300

# Accepted values checked by the data tests.
ACCEPTED_STATES = ("RUNNING", "IDLE", "ALARM")
ACCEPTED_STATUSES = ("OK", "TOO_COLD", "TOO_HOT", "NOT_APPLICABLE")

# Source freshness limits, seconds.
FRESHNESS_WARN_SECONDS = 1800
FRESHNESS_ERROR_SECONDS = 7200

# Reference "now" for monitoring queries over the captured fortnight.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 16, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Rooms shown on the dashboard mosaic.
MOSAIC_ROOMS = ("CF-001", "CF-002", "QF-001", "A-121", "U-015")

# Default histogram bucket upper bounds, seconds, of the processing-time histogram.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)

# Live view window: number of newest journal rows, clamped to 1-1000.
LIVE_LIMIT = 240
RECENT_LIMIT = 8

# Local wall-clock zone of the sites, for display.
SITE_TIME_ZONE = "Europe/Paris"

# Components of the pipeline and the jobs of their scrape targets.
COMPONENTS = ("mqtt_kafka_bridge", "kafka_postgres_consumer", "mqtt_raw_listener")
