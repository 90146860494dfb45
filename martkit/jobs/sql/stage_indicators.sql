-- Indicator staging view.
SELECT store, date, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5,
       cpi, unemployment, isholiday FROM store_indicators
