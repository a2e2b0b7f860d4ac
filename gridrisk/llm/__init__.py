"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Every operator is a function from DataFrames to a DataFrame. They share these conventions:

- Null text is treated as an empty string, and an empty table gives an empty result.
- An operator reads only the columns that it names, so other columns never cause name collisions.
  Input columns listed in ``carry`` are passed through to the result, unless the operator outputs
  a column of the same name.
- Row-wise operators return duplicate results for duplicate rows. Operators that compare documents
  treat rows with the same id and text as one document, and order null ids last.
- Intermediate tables are written under ``spark.checkpoint.dir`` to tolerate executor loss.
"""
