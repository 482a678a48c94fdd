SELECT * FROM as_of
