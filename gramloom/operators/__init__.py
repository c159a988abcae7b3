"""DataFrame-to-DataFrame transformations.

The operators share four table schemas:

* words: ``words array<string>`` plus any other columns, one row per line of text;
* counts: ``n, w1, w2, w3, cnt``, with unused word columns null and the token total at ``n = 0``;
* statistics: ``w1, w2, w3`` and the six counts ``n1, n2, n3, c0, c1, c2`` of that trigram;
* model: ``w1, w2, w3, p``, the probability that ``w3`` follows the context ``w1 w2``.

An operator that reads a table more than once first passes it to
``gramloom.sources.scratch.materialize``, so calling an operator may trigger Spark jobs. To reuse a
computed table across several operators, materialize it beforehand so that it is stored only once.
"""
