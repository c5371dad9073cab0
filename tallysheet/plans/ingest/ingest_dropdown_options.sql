-- The options of each field's first definition.
SELECT * FROM options
