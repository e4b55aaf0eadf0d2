"""Ingest, store and analyse air-quality telemetry and official measurements with Spark."""

from airledger.session import configure, start_session
from airledger.store import Store

__all__ = ["Store", "configure", "start_session"]
