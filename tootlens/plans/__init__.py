"""Named queries.

Each query is a function ``(spark, data_dir, **parameters) -> DataFrame`` that
reads the landed tables under ``data_dir`` (``feed_events``,
``topic_messages``, ``processed_messages``, ``lexicon``) and returns its
result lazily, except the streaming queries, which first run their stream to
the end of the available input and then return what the stream wrote.
"""
