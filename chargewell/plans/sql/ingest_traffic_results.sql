SELECT line_no, Nr, Zaehlstelle, Kanton, Strasse, Richtung, Jan, Feb, Mrz, Apr, Mai, Jun, Jul, Aug,
       Sep, Okt, Nov, Dez, DTV, DWV, SV_Anteil
FROM traffic_results
