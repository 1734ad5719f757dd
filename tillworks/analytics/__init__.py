"""Reports and analyses: functions that take validated tables and return a DataFrame.

Revenue is always the sum of the order lines' ``subtotal``, never the order header's total.
All order statuses, duplicate lines and returns are included unless a function says otherwise.
Strings are compared exactly. Most functions are lazy and only build a query plan; those that
reuse an intermediate result materialize it eagerly.
"""
