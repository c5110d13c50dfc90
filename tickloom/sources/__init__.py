"""Tick data sources: stored tables, Kafka topics and their JSON payloads."""
