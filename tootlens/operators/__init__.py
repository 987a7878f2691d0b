"""DataFrame -> DataFrame operators.

Operators never collect data to the driver.  Each one is lazy: it adds to the
logical plan and leaves physical choices (exchange, join strategy, partial
aggregation) to Catalyst and adaptive execution.
"""
