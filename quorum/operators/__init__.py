"""DataFrame -> DataFrame operators, grouped by the data they work on.

* ``scores``      features, filters, summaries, samples and joins of score records
* ``ordering``    skew-safe running sums, global positions, top-k
* ``counters``    counter values and running values from event tables
* ``gradients``   combining per-party gradient reports per training round
* ``samples``     validating party samples against the registry
* ``federated``   local gradients, sufficient statistics and FedSGD training
* ``landing``     parsing landed CSV / JSON-lines score files
* ``snapshots``   latest score per member and snapshot upserts
* ``sweeps``      one shared summary against many parameter rows
* ``batch_udfs``  NumPy / pandas batch maps and Python row predicates
"""
