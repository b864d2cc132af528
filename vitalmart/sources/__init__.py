"""Readers and writers for input tables, raw CSV deliveries, gold tables and scratch storage."""
