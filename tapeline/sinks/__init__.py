"""Destinations: Kafka topics and record folders, the console, tees, delivery audit and user handlers."""
