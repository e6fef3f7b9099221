-- The cell names that feed each catalog column, best first.
FROM (VALUES
    ('schema', 'table_name', ['TableName', 'Table']),
    ('schema', 'column_name', ['ColumnName', 'Column']),
    ('schema', 'data_type', ['PandasDataType', 'DataType', 'Type']),
    ('schema', 'is_hidden', ['IsHidden', 'Hidden']),
    ('schema', 'is_key', ['IsKey', 'Key']),
    ('schema', 'sort_by_column', ['SortByColumn', 'SortBy']),
    ('dax_measures', 'table_name', ['TableName', 'Table']),
    ('dax_measures', 'measure_name', ['MeasureName', 'Name']),
    ('dax_measures', 'expression', ['Expression', 'DAXExpression']),
    ('dax_measures', 'format_string', ['FormatString', 'Format']),
    ('dax_measures', 'is_hidden', ['IsHidden', 'Hidden']),
    ('dax_measures', 'description', ['Description']),
    ('dax_tables', 'table_name', ['TableName', 'Name']),
    ('dax_tables', 'expression', ['Expression']),
    ('power_query', 'table_name', ['TableName', 'Name']),
    ('power_query', 'expression', ['Expression']),
    ('m_parameters', 'parameter_name', ['ParameterName', 'Name']),
    ('m_parameters', 'description', ['Description']),
    ('m_parameters', 'expression', ['Expression']),
    ('m_parameters', 'modified_time', ['ModifiedTime', 'ModifiedDate']),
    ('relationships', 'from_table', ['FromTableName', 'FromTable']),
    ('relationships', 'from_column', ['FromColumnName', 'FromColumn']),
    ('relationships', 'to_table', ['ToTableName', 'ToTable']),
    ('relationships', 'to_column', ['ToColumnName', 'ToColumn']),
    ('relationships', 'cardinality', ['Cardinality']),
    ('relationships', 'cross_filter_direction', ['CrossFilterDirection', 'FilterDirection']),
    ('relationships', 'is_active', ['IsActive', 'Active']),
    ('statistics', 'table_name', ['TableName', 'Table']),
    ('statistics', 'column_name', ['ColumnName', 'Column']),
    ('statistics', 'cardinality', ['Cardinality']),
    ('statistics', 'total_size_bytes', ['TotalSize', 'TotalSizeBytes']),
    ('statistics', 'data_size_bytes', ['DataSize', 'DataSizeBytes']),
    ('statistics', 'dictionary_size_bytes', ['DictionarySize', 'DictionarySizeBytes']),
    ('statistics', 'encoding', ['Encoding']),
    ('statistics', 'table_row_count', ['RowCount', 'Cardinality', 'Rows']),
    ('metadata', 'metadata_key', ['Key', 'Name', 'MetadataKey']),
    ('metadata', 'metadata_value', ['Value', 'MetadataValue'])
) AS known (extract_name, field, spellings)
