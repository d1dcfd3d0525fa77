"""Text corpus preprocessing for language model training.

Extraction and scoring   ``html_extraction``, ``language_id``, ``quality``, ``toxicity``
Deduplication            ``exact_dedup``, ``jaccard_join``, ``substring_dedup``,
                         ``suffix_array_dedup``
Post-processing          ``decontamination``, ``packing``
Built-in queries         ``queries``

The remaining modules are shared utilities. Nothing else in tillroll depends on this package.
"""
