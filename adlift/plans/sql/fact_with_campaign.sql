SELECT * FROM fwc
