"""A small synthetic delivery for each client, as CSV text keyed by file type."""

ALPHA = {
    "orders": """order_id,code,order_date,subtotal_price
1,SAVE10,2024-03-15,$100.00
2, save10 ,03/15/2024,"50,50"
3,POD20,16-03-2024,"$1,200.00"
4,NOPE,2024-03-15,10
5,,2024-03-15,10
6,SAVE10,soon,10
7,SAVE10,2024-03-15,n/a
""",
    "codes": "Promo Code\nSAVE10\nsave10\nPOD20\n",
}

BETA = {
    "sales": """date,Show,Promo Code,Sales,Orders,New,Lapsed,Active
2024-03-15,Morning,X,300,6,200,0,100
2024-03-15,morning,X,90,3,30,30,30
2024-03-15,Evening,OWN,40,n/a,40,0,0
2024-03-15,Twin,X,100,2,0,100,0
2024-03-15,Ghost,X,10,1,10,0,0
2024-03-15,Night,X,10,1,10,0,0
2024-03-15,Morning,X,10,1,0,-5,0
soon,Morning,X,10,1,10,0,0
""",
    "shows_and_codes": "OMAHA SHOWNAME,CODE\nMORNING,AM\nEvening,\nTwin,T1\nTwin,T2\nNight,PM\n",
    "salesforce": "Show_Name\nmorning\nevening\ntwin\n",
}

GAMMA = {
    "sales": """id,sale_date,value_eur,item_id,units,code
A1,15/03/2024,"€12,50",item-1,1,G1
a2,2024/03/15,20,item-2,2,g1
A3,2024-03-15,-5,item-3,-1,
A4,soon,10,item-4,1,G1
ZZ,soon,10,item-5,1,G1
""",
    "salesforce": "ShowID\na1\nA2\nA2\nA3\nA4\n",
}

ADS = {"adscribe": """Report_Date,created_at,Earnings,Units,Impressions,Code,Show
2024-03-15,,60,2,2000,AD1,Morning
soon,2024-03-15 08:00:00,40,1,1000,ad1,Morning
2024-03-16,,n/a,,500,,Evening
,,10,1,100,AD1,Morning
"""}

DELIVERIES = {"alpha": ALPHA, "beta": BETA, "gamma": GAMMA, "adscribe": ADS}
