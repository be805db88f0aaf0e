-- Every serving reading of serial 1770000042.
SELECT * FROM served_readings WHERE device_sn = '1770000042'
