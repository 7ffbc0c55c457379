"""Text preprocessing for language model training. The rest of the library does not depend on this package.

``warc``, ``derivatives``   web archives, and the metadata and plain-text records derived from their responses
``main_text``               block-level main content extraction from HTML
``language``                byte-level and document-level language identification
``near_duplicates``         near-duplicate document clustering with SimHash
``repeated_passages``       duplicate passage detection with content-defined chunking
``decontamination``         benchmark contamination detection using a ``positional_index``
``secret_scan``             detection of credentials and other random-looking strings
``impact_search``           exact maximum inner product search
``chat``                    dialogue rendering from each participant's perspective
``packing``                 packing into fixed-length token sequences with little padding
``queries``                 queries that run these operators on the tables in a data directory
"""
