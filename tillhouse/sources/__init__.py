"""Readers and writers for CSV deliveries, layers, marts, reports and upserted tables."""
