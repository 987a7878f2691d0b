"""Readers for the feed, the topics and the lexicon: landed tables (batch or
stream) and live Kafka topics."""
