"""Text corpus preprocessing for language model training.

``html_extraction``     main-content extraction from web pages using each host's consensus layout
``quality_rules``       rule-based quality checks for documents and their hosts
``quality_classifier``  supervised quality scoring with attention over passages
``language_model``      Kneser-Ney n-gram model and document perplexity
``line_dedup``          removal of lines shared by many documents
``substring_dedup``     removal of passages that occurred earlier in the corpus
``minhash_dedup``       near-duplicate text clustering
``embedding_dedup``     near-duplicate embedding clustering
``mixing``              downsampling and upsampling of sources to target weights
``packing``             packing of tokens into fixed-capacity sequences
``queries``             each operator over a table directory, called as ``query(spark, data_dir)``

Documents have an integer ``doc_id`` column and a ``text`` column. Every operator selects its
required columns first, so extra input columns never collide with its internal column names.
"""
