"""Continuous jobs: file-fed streams with durable progress and keyed state.

Keyed state lives in Spark's state store.  Jobs that only add rows append them
through the file sink; jobs that keep a result up to date merge each batch's
changed rows into a keyed table, under the batch's number, so that a batch
replayed after a failure changes nothing.  Jobs whose result depends on the
order of rows get them through ``keyed.in_order``.
"""
