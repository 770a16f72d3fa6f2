"""DataFrame -> DataFrame operators of the counting job.

* ``records``: payload projections and the empty-payload filter.
* ``windows``: micro-batch buckets and sliding, tumbling and incremental counts (expand and delta plans).
* ``scan``: ordered per-key scans over (key, time slice), safe for hot keys.
* ``changes``: the change detector (idle or immediate zeros) and idle expiry of update sequences.
* ``keys``: 128-bit payload fingerprints for shuffle-heavy plans.
* ``upsert``: compacting updates and versioned keyed upserts.
* ``sinks``: result documents and the chunked bulk update-or-insert sink.
* ``audits``: redelivery, offset gaps and ranges, lateness of landed Kafka records.
* ``validation``: click-event schema checks, store and update-stream validation.
* ``rankings`` and ``sketches``: top-k, HyperLogLog++, quantiles and Misra-Gries heavy hitters.
"""
