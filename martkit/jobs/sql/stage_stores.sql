-- Store staging view.
SELECT store, type AS store_type, size AS store_size FROM store_profiles
