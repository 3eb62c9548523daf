"""The jobs' structured log: one JSON object per line, on the ``tillhouse.events`` logger."""

import json
import logging
from datetime import date

EVENT_LOGGER = logging.getLogger("tillhouse.events")


def log_event(layer: str, stage: str, run_date: date, **details) -> None:
    event = {
        "layer": layer,
        "stage": stage,
        "ingest_date": run_date.isoformat(),
        **details,
    }
    EVENT_LOGGER.info(json.dumps(event, separators=(",", ":")))
